"""Event-sequence and grid analytics on PySpark.

``seqgrid.operators`` provides generic DataFrame operators, ``seqgrid.games`` implements the rules of three
grid games, and ``seqgrid.jobs`` contains the jobs that apply both to the stored logs.
"""

__version__ = "0.1.0"
