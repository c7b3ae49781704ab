"""Array expressions that complement Spark's higher-order functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK = 64


def empty_array(element_type: str) -> Column:
    """Return an empty array of the given element type."""
    return F.array().cast(f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which can reuse it in lambdas without recomputation."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def flat_map(values: Column, func: Callable[..., Column]) -> Column:
    """Map each element to an array and flatten the result."""
    return F.flatten(F.transform(values, func))


def scan(
    values: Column,
    initial: Column,
    step: Callable[[Column, Column], Column],
    emit: Callable[[Column], Column] = lambda state: state,
) -> Column:
    """Like ``aggregate``, but return ``emit(state)`` for the initial state and after each element.

    Appending to an array copies it, so the output is accumulated in blocks. This keeps the cost
    close to linear for long inputs.
    """

    def make_accumulator(state: Column, output: Column) -> Column:
        return F.struct(state.alias("state"), output.alias("output"))

    def scan_element(acc: Column, value: Column) -> Column:
        return let(
            step(acc.state, value),
            lambda state: make_accumulator(
                state, F.array_append(acc.output, emit(state))
            ),
        )

    def scan_block(acc: Column, block_start: Column) -> Column:
        return F.aggregate(
            F.slice(values, block_start, _SCAN_BLOCK),
            make_accumulator(acc.state, F.array_repeat(emit(acc.state), 0)),
            scan_element,
            lambda block: make_accumulator(
                block.state, F.array_append(acc.output, block.output)
            ),
        )

    block_starts = F.sequence(
        F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_BLOCK)
    )
    initial_acc = make_accumulator(initial, F.array(F.array(emit(initial))))
    return F.aggregate(
        block_starts, initial_acc, scan_block, lambda acc: F.flatten(acc.output)
    )


def compress_runs(values: Column, key: Callable[[Column], Column]) -> Column:
    """Shorten each run of equal keys to at most three elements, preserving its endpoints and length parity.

    Toggling twice is a no-op, so the compressed array has the same effect on any consumer
    that toggles on or ignores a repeated input.
    """

    def is_run_start(index: Column) -> Column:
        return (index == 0) | ~key(F.get(values, index)).eqNullSafe(
            key(F.get(values, index - 1))
        )

    def compress_run(start: Column, end: Column) -> Column:
        head_length = F.when(end - start == 1, 0).otherwise((end - start) % 2 + 1)
        return F.concat(
            F.slice(values, start + 1, head_length), F.slice(values, end, 1)
        )

    def compress_all(run_starts: Column) -> Column:
        return flat_map(
            run_starts,
            lambda start, i: compress_run(
                start, F.coalesce(F.get(run_starts, i + 1), F.size(values))
            ),
        )

    return let(
        F.filter(F.transform(values, lambda _, index: index), is_run_start),
        compress_all,
    )
