"""Rules of gravity, tictactoe and minesweeper, implemented as transformations of click logs."""
