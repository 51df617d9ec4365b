"""A banded bit-parallel edit distance check (Myers 1999; Hyyro 2003), as a column expression.

Strings are compared in UTF-32, which allows constant-time access to any character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    concat,
    encode,
    getbit,
    least,
    lit,
    log2,
    reverse,
    sequence,
    shiftleft,
    shiftright,
    struct,
    substr,
    transform,
    when,
)

from platecast.functions.arrays import evaluate_once
from platecast.functions.numbers import total

MAX_EDITS = 30

_BYTES_PER_CHAR = 4
_PADDING_CHAR = b"\xff" * _BYTES_PER_CHAR
_COLUMNS_PER_STEP = 16


def within_edit_distance(left: Column, right: Column, edits: int) -> Column:
    """Return whether two strings differ by at most ``edits`` character insertions, deletions or substitutions.

    The common prefix and suffix are stripped first. For the remainder, a long encodes the deltas between the
    ``2 * edits + 1`` cells around the diagonal in one column of the distance matrix, so each character costs a few bit
    operations. The scan short-circuits as soon as the diagonal that ends in the last cell exceeds ``edits``.
    """
    if not 0 <= edits <= MAX_EDITS:
        raise ValueError(f"edits must be from 0 to {MAX_EDITS}")

    def order_longer_first(pair: Column) -> Column:
        return when(F.length(pair[0]) >= F.length(pair[1]), pair).otherwise(
            reverse(pair)
        )

    ordered = evaluate_once(
        array(encode(left, "UTF-32"), encode(right, "UTF-32")), order_longer_first
    )
    stripped = _strip_common_affix(
        _strip_common_affix(ordered, at_end=False), at_end=True
    )
    return evaluate_once(
        stripped, lambda pair: _banded_edit_distance(pair[0], pair[1], edits) <= edits
    )


def _char_length(text: Column) -> Column:
    return (F.length(text) / _BYTES_PER_CHAR).cast("int")


def _char_substring(
    text: Column, start: Column | int, length: Column | int = 1
) -> Column:
    return substr(text, lit(start * _BYTES_PER_CHAR + 1), lit(length * _BYTES_PER_CHAR))


def _strip_common_affix(pair: Column, at_end: bool) -> Column:
    """Strip the common prefix (suffix if ``at_end``) of a (longer, shorter) pair, finding its length by binary search."""

    def get_affix(text: Column, length: Column, is_suffix: bool) -> Column:
        return _char_substring(
            text, _char_length(text) - length if is_suffix else 0, length
        )

    def strip_affix(texts: Column) -> Column:
        def bisect_step(bounds: Column, _: Column) -> Column:
            mid = shiftright(bounds[0] + bounds[1] + 1, 1)
            is_match = get_affix(texts[0], mid, at_end) == get_affix(
                texts[1], mid, at_end
            )
            return when(is_match, array(mid, bounds[1])).otherwise(
                array(bounds[0], mid - 1)
            )

        steps = sequence(lit(0), log2(_char_length(texts[1]) + 1).cast("int"))
        affix_length = aggregate(
            steps, array(lit(0), _char_length(texts[1])), bisect_step
        )[0]
        return evaluate_once(
            affix_length,
            lambda n: transform(
                texts, lambda text: get_affix(text, _char_length(text) - n, not at_end)
            ),
        )

    return evaluate_once(pair, strip_affix)


def _banded_edit_distance(longer: Column, shorter: Column, max_edits: int) -> Column:
    """Return the edit distance if it is at most ``max_edits``, otherwise some value above ``max_edits``.

    Bit ``k`` of a column's bit vectors is the cell ``k - max_edits`` rows below the main diagonal. The state fields
    ``up`` and ``down`` (VP and VN in Hyyro's notation) mark the cells that are one more, or one less, than the cell above.
    """
    band_width = 2 * max_edits + 1
    length_diff = _char_length(longer) - _char_length(shorter)
    band_mask = lit((1 << band_width) - 1).cast("long")

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        return struct(vp.alias("up"), vn.alias("down"), distance.alias("distance"))

    def bitwise_nor(left: Column, right: Column) -> Column:
        return bitwise_not(left.bitwiseOR(right)).bitwiseAND(band_mask)

    def compute_next_column(state: Column, match_mask: Column) -> Column:
        vp, vn = state["up"], state["down"]

        def update_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(bitwise_nor(d0, vp))
            hn = d0.bitwiseAND(vp)
            d0_shifted = shiftright(d0, 1)
            distance = state["distance"] + 1 - getbit(d0, length_diff + max_edits)
            return make_state(
                hn.bitwiseOR(bitwise_nor(d0_shifted, hp)),
                d0_shifted.bitwiseAND(hp),
                distance,
            )

        # D0 marks the cells with a zero diagonal delta, i.e. those equal to their upper-left neighbour.
        d0 = (
            (match_mask.bitwiseAND(vp) + vp)
            .bitwiseXOR(vp)
            .bitwiseOR(match_mask)
            .bitwiseOR(vn)
        )
        return evaluate_once(d0.bitwiseAND(band_mask), update_state)

    def scan(padded_longer: Column) -> Column:
        def process_char(state: Column, position: Column) -> Column:
            match_bits = (
                _char_substring(padded_longer, position + k)
                == _char_substring(shorter, position)
                for k in range(band_width)
            )
            match_mask = total(
                shiftleft(bit.cast("long"), k) for k, bit in enumerate(match_bits)
            )
            next_state = evaluate_once(
                match_mask, lambda mask: compute_next_column(state, mask)
            )
            return when(state["distance"] > max_edits, state).otherwise(next_state)

        def process_chunk(state: Column, start: Column) -> Column:
            positions = sequence(
                start, least(start + _COLUMNS_PER_STEP, _char_length(shorter)) - 1
            )
            return when(state["distance"] > max_edits, state).otherwise(
                aggregate(positions, state, process_char)
            )

        initial_state = make_state(
            lit((1 << band_width) - (1 << max_edits)).cast("long"),
            lit(0).cast("long"),
            length_diff,
        )
        chunk_starts = sequence(
            lit(0), _char_length(shorter) - 1, lit(_COLUMNS_PER_STEP)
        )
        return aggregate(chunk_starts, initial_state, process_chunk)["distance"]

    banded_distance = evaluate_once(
        concat(lit(_PADDING_CHAR * max_edits), longer), scan
    )
    return when(
        (length_diff > max_edits) | (_char_length(shorter) == 0), length_diff
    ).otherwise(banded_distance)
