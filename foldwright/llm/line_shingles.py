"""Character shingling of lines in Spark SQL, for MinHash LSH and candidate verification."""

from __future__ import annotations

from fractions import Fraction
from itertools import batched

from pyspark.sql import DataFrame

from foldwright.functions.sql import array, aliased_columns, total
from foldwright.llm.banding import Similarity
from foldwright.llm.corpus import let

# Shingles batched into each row when computing signatures, to amortize the aggregation cost.
SHINGLES_PER_ROW = 8
# MinHash permutations derived from one 64-bit hash, each using a different bit shift.
PERMUTATIONS_PER_HASH = 48
# Minimum expected number of early (below-cutoff) ranks per line in each permutation.
EARLY_RANKS = 6
MAX_ZEROS = 6
PARITY_WORDS = 16
# UTF-32 is fixed-width, so a shingle can be sliced by offset without scanning earlier characters.
_CHARACTER_BYTES = 4


def compute_lsh_buckets(
    lines: DataFrame, keys: list[str], similarity: Similarity
) -> DataFrame:
    """Replace ``line`` with ``buckets``, which holds one hash per band of its MinHash signature.

    ``keys`` identify a line, and input already partitioned by them is not shuffled. The few values
    that :func:`compute_partial_minhashes` leaves null are filled in by scanning all shingles.
    """
    banding, minhash_arrays, signature = similarity.banding, {}, []
    for permutations in batched(range(banding.hashes), PERMUTATIONS_PER_HASH):
        offset = permutations[0]
        hashes = _map_shingles(
            "line", similarity.shingle, _signature_hash("start", offset, similarity)
        )
        min_expr = "coalesce(known, array_min(transform(hashes, one -> shiftleft(one, shift))))"
        filled = f"transform(minima_{offset}, (known, shift) -> {min_expr})"
        filled = let("hashes", f"array_distinct({hashes})", filled)
        minhash_arrays[f"all_minima_{offset}"] = (
            f"if(is_open, {filled}, minima_{offset})"
        )
        signature += [f"all_minima_{offset}[{i - offset}]" for i in permutations]
    band_hashes = (
        f"xxhash64({band}, {', '.join(signature[band :: banding.bands])})"
        for band in range(banding.bands)
    )
    return (
        lines.join(
            compute_partial_minhashes(lines, keys, similarity).hint("merge"), keys
        )
        .select("*", *aliased_columns(**minhash_arrays))
        .select(
            *lines.drop("line").columns, *aliased_columns(buckets=array(band_hashes))
        )
    )


def compute_partial_minhashes(
    lines: DataFrame, keys: list[str], similarity: Similarity
) -> DataFrame:
    """Compute each line's MinHash values as arrays ``minima_n``, starting at permutation ``n``.

    A permutation with no early rank yields null and sets ``is_open`` for the line. A rank is early
    if it falls below a cutoff: like the minimum signed integer, it starts with a one bit followed
    by zeros, with more zeros required for longer lines. A few bitwise operations test this for all
    permutations at once, so most shingle rows skip the comparison for any given permutation.
    SQL lambdas are avoided so that Spark can use code generation throughout.
    """
    positions = range(SHINGLES_PER_ROW)
    zero_bits = range(1, MAX_ZEROS + 1)
    hashes = {}
    early_masks = {}
    aggregations = {}
    minhash_arrays = {}
    for permutations in batched(
        range(similarity.banding.hashes), PERMUTATIONS_PER_HASH
    ):
        offset = permutations[0]
        hash_cols = [f"hash_{offset}_{position}" for position in positions]
        for position, name in enumerate(hash_cols):
            start = f"least(start + {position * _CHARACTER_BYTES}, last)"
            hashes[name] = _signature_hash(start, offset, similarity)
        shingle_masks = (
            f"({name} & ~({' | '.join(f'shiftleft({name}, zero_{i})' for i in zero_bits)}))"
            for name in hash_cols
        )
        early_masks[f"early_{offset}"] = (
            f"if(zeros < 1, -1L, {' | '.join(shingle_masks)})"
        )
        for shift, i in enumerate(permutations):
            ranks = ", ".join(f"shiftleft({name}, {shift})" for name in hash_cols)
            has_early_rank = f"shiftleft(early_{offset}, {shift}) < 0"
            aggregations[f"smallest_{i}"] = (
                f"min(least({ranks})) FILTER (WHERE {has_early_rank})"
            )
        minhash_arrays[f"minima_{offset}"] = array(
            f"smallest_{i}" for i in permutations
        )
    has_nulls = (
        f"array_contains({array(f'{name} IS NULL' for name in aggregations)}, true)"
    )
    step = SHINGLES_PER_ROW * _CHARACTER_BYTES
    return (
        lines.select(*keys, *aliased_columns(symbols=_symbols("line")))
        .select("*", *aliased_columns(last=_last_shingle_start(similarity.shingle)))
        .select(
            "*",
            *aliased_columns(
                zeros=f"int(log2(last / {2 * EARLY_RANKS * _CHARACTER_BYTES}))"
            ),
        )
        .select(
            "*",
            *aliased_columns(**{f"zero_{i}": f"least({i}, zeros)" for i in zero_bits}),
        )
        .select("*", *aliased_columns(start=f"explode(sequence(1, last, {step}))"))
        .select("*", *aliased_columns(**hashes))
        .select("*", *aliased_columns(**early_masks))
        .groupBy(*keys)
        .agg(*aliased_columns(**aggregations))
        .select(*keys, *aliased_columns(**minhash_arrays, is_open=has_nulls))
    )


def shingle_hashes(line: str, width: int) -> str:
    """Build SQL for a line's 64-bit shingle hashes. A line shorter than ``width`` is one shingle."""
    return _map_shingles(line, width, f"xxhash64({_shingle('start', width)})")


def meets_jaccard_threshold(total_size: str, diff_size: str, threshold: float) -> str:
    """Build a SQL predicate that checks whether two sets meet a Jaccard similarity threshold.

    ``total_size`` is the sum of their sizes; ``diff_size`` is the size of their symmetric difference.
    """
    numerator, denominator = Fraction(threshold).limit_denominator().as_integer_ratio()
    return f"{denominator - numerator}L * ({total_size}) >= {denominator + numerator}L * ({diff_size})"


def compute_parity_bitmaps(
    df: DataFrame, keys: list[str], hashes_col: str
) -> DataFrame:
    """Compute a ``parity`` bitmap per key by toggling one bit for each hash in ``hashes_col``."""
    word_index = f"shiftright(member, 6) & {PARITY_WORDS - 1}"
    bitmap_words = (f"bit_xor(if(word = {i}, bit, 0L))" for i in range(PARITY_WORDS))
    return (
        df.select(*keys, *aliased_columns(member=f"explode_outer({hashes_col})"))
        .select(
            *keys,
            *aliased_columns(word=word_index, bit="shiftleft(1L, int(member & 63))"),
        )
        .groupBy(*keys)
        .agg(*aliased_columns(parity=array(bitmap_words)))
    )


def symmetric_difference_lower_bound(left: str, right: str) -> str:
    """Build SQL for a lower bound on the size of two sets' symmetric difference.

    ``left`` and ``right`` are their bitmaps from :func:`compute_parity_bitmaps`.
    """
    return total(
        [f"bit_count({left}[{i}] ^ {right}[{i}])" for i in range(PARITY_WORDS)]
    )


def _signature_hash(start: str, hash_index: int, similarity: Similarity) -> str:
    return f"xxhash64({similarity.seed}L, {hash_index}, crc32({_shingle(start, similarity.shingle)}))"


def _map_shingles(line: str, width: int, value_expr: str) -> str:
    starts = f"sequence(1, {_last_shingle_start(width)}, {_CHARACTER_BYTES})"
    return let("symbols", _symbols(line), f"transform({starts}, start -> {value_expr})")


def _symbols(line: str) -> str:
    return f"encode({line}, 'UTF-32')"


def _last_shingle_start(width: int) -> str:
    return f"greatest(length(symbols) - {width * _CHARACTER_BYTES - 1}, 1)"


def _shingle(start: str, width: int) -> str:
    return f"substring(symbols, {start}, {width * _CHARACTER_BYTES})"
