"""Fuzzy deduplication of lines across a corpus, in DataFrame operations only.

1. Equal lines become one, which gets a MinHash signature of its character shingles.
2. Band hashes are shuffled, and lines that share no bucket with another are done.
3. The others are verified against their buckets' pivots, by the Jaccard similarity of their whole
   shingle sets, and union-find joins the similar ones. That settles most buckets in linear time.
4. Where a bucket still spans several components, their lines are compared too. So the components
   are those of all candidate pairs, and of each only the first occurrence stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import aliased_columns
from foldwright.llm.banding import Similarity
from foldwright.llm.corpus import (
    ROW_KEY,
    WORD,
    let,
    normalize_line_whitespace,
    to_text_rows,
)
from foldwright.llm.line_shingles import (
    meets_jaccard_threshold,
    symmetric_difference_lower_bound,
    compute_lsh_buckets,
    compute_parity_bitmaps,
    shingle_hashes,
)
from foldwright.operators.components import union_find
from foldwright.operators.groups import (
    salted_join,
    with_group_totals,
    filter_duplicate_keys,
)
from foldwright.sources.staging import Staging

LINE_SIMILARITY = Similarity(shingle=8, threshold=0.8, recall=0.998, max_hashes=64)
# A bucket that spans several components is compared in parts of about so many lines.
PART_LINES = 1024

_LINES = r"split(text, '\n')"
_LINE_KEY = [*ROW_KEY, "line_no"]
_PIVOT_PAIR_KEY = ["node", "pivot"]


def remove_duplicate_lines(
    documents: DataFrame, similarity: Similarity = LINE_SIMILARITY
) -> DataFrame:
    """Keep one line of each group of similar lines: the first by ``doc_id`` and place.

    Returns per row ``doc_id``, ``n_lines``, ``removed_lines`` (their numbers, from 0) and the
    remaining ``text``. Lines end at ``\\n`` and are compared without regard to case or spacing.
    Repeats within a document go as well. Blank lines always stay, so a null or empty text has one
    line and comes back empty. Repeated rows are one document, and each shows its result.
    """
    rows = to_text_rows(documents).select(*ROW_KEY, "text")
    with Staging(documents.sparkSession) as staging:
        lines = staging.store(_distinct_lines(rows, similarity))
        members = lines.select("node", *aliased_columns(bucket="explode(buckets)"))
        members = staging.store(filter_duplicate_keys(members, "bucket", "node"))
        candidates = staging.store(
            lines.drop("buckets").join(members, "node", "left_semi")
        )
        line_texts = staging.store(_join_line_texts(candidates, rows))
        roots = _find_connected_components(members, line_texts, similarity, staging)
        kept = staging.result(_select_lines_to_keep(lines, candidates, roots))
    return rows.join(kept, ROW_KEY, "left").select(
        "doc_id", F.inline(F.expr(_filter_lines("kept")))
    )


def _normalize_line(line: str) -> str:
    return f"lower(trim({normalize_line_whitespace(line)}))"


def _distinct_lines(rows: DataFrame, similarity: Similarity) -> DataFrame:
    """Each distinct line, told by a 128-bit digest, with its first place, buckets and a number."""
    distinct = (
        rows.selectExpr(*ROW_KEY, f"posexplode({_LINES}) AS (line_no, line)")
        .filter(f"line RLIKE {WORD}")
        .select(*_LINE_KEY, *aliased_columns(line=_normalize_line("line")))
        .groupBy(*aliased_columns(high="xxhash64(line)", low="xxhash64(0, line)"))
        .agg(
            *aliased_columns(
                first=f"min(struct({', '.join(_LINE_KEY)}, line))", copies="count(*)"
            )
        )
        # Signing reads these twice. If both readings need the count, they share one shuffle.
        .filter("copies > 0")
        .select("high", "low", "copies", "first.*")
    )
    signed = compute_lsh_buckets(distinct, ["high", "low"], similarity)
    # The more copies a line has, the smaller its number, so the smallest in a bucket is typical.
    node = (
        "monotonically_increasing_id() - shiftleft(bigint(least(log2(copies), 31)), 58)"
    )
    return signed.select(*_LINE_KEY, "buckets", *aliased_columns(node=node))


def _join_line_texts(candidates: DataFrame, rows: DataFrame) -> DataFrame:
    wanted = candidates.groupBy(*ROW_KEY).agg(
        *aliased_columns(wanted="collect_list(struct(node, line_no))")
    )
    return (
        rows.join(wanted, ROW_KEY)
        .select("wanted", *aliased_columns(lines=_LINES))
        .select("lines", F.inline("wanted"))
        .select("node", *aliased_columns(line="lines[line_no]"))
        .select("node", *aliased_columns(line=_normalize_line("line")))
        .distinct()
    )


def _find_connected_components(
    members: DataFrame, line_texts: DataFrame, similarity: Similarity, staging: Staging
) -> DataFrame:
    """Each linked ``node`` with the ``root`` of its component. A root itself gets no row."""
    members = staging.store(
        with_group_totals(
            members, ["bucket"], "node", pivot=("min", "node"), crowd=("sum", "1")
        )
    )
    spokes = staging.store(_compare_to_pivots(members, line_texts, similarity))
    roots = union_find(spokes.filter("similar").select(*_PIVOT_PAIR_KEY), staging)
    unsettled = staging.store(_find_unresolved_lines(members, spokes, roots))
    merged = union_find(
        _find_cross_component_edges(unsettled, similarity.threshold), staging
    )
    moved = salted_join(roots, merged.toDF("root", "new_root"), ["root"], "node")
    every = roots.union(merged).union(moved.select("node", "new_root"))
    return staging.store(every.groupBy("node").agg(*aliased_columns(root="min(root)")))


def _compare_to_pivots(
    members: DataFrame, line_texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Each line against each of its pivots: whether they are ``similar``, and its ``size``.

    If a third line shares their bucket, ``difference`` has the shingles of only one of the two.
    """
    pairs = (
        members.filter("node != pivot")
        .groupBy(*_PIVOT_PAIR_KEY)
        .agg(*aliased_columns(crowd="max(crowd)"))
    )
    pivots = line_texts.toDF("pivot", "pivot_line")
    width = similarity.shingle
    sizes = "2 * size - size(added) + size(lost)"
    differing = "size(added) + size(lost)"
    return (
        salted_join(pairs, pivots, ["pivot"], "node")
        .join(line_texts, "node")
        .select(
            "*",
            *aliased_columns(
                ours=shingle_hashes("line", width),
                theirs=shingle_hashes("pivot_line", width),
            ),
        )
        .select(
            "*",
            *aliased_columns(
                size="size(array_distinct(ours))",
                added="array_except(ours, theirs)",
                lost="array_except(theirs, ours)",
            ),
        )
        .select(
            *_PIVOT_PAIR_KEY,
            "size",
            *aliased_columns(
                similar=meets_jaccard_threshold(sizes, differing, similarity.threshold),
                difference="if(crowd > 2, concat(added, lost), NULL)",
            ),
        )
    )


def _find_unresolved_lines(
    members: DataFrame, spokes: DataFrame, roots: DataFrame
) -> DataFrame:
    """The buckets' lines that are yet to be compared, and which lie ``outside`` the pivot's set."""
    rooted = (
        members.filter("crowd > 2")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    spans = with_group_totals(
        rooted,
        ["bucket"],
        "node",
        pivot_root=("min", "if(node = pivot, root, NULL)"),
        lowest=("min", "if(node != pivot, root, NULL)"),
        highest=("max", "if(node != pivot, root, NULL)"),
    )
    crowded = spokes.filter("difference IS NOT NULL")
    return (
        spans.filter("node != pivot AND lowest < highest")
        .join(crowded, _PIVOT_PAIR_KEY)
        .join(
            compute_parity_bitmaps(crowded, _PIVOT_PAIR_KEY, "difference"),
            _PIVOT_PAIR_KEY,
        )
        .select(
            *"bucket node root size difference parity".split(),
            *aliased_columns(
                outside="root != pivot_root", parts=f"ceil(crowd / {PART_LINES})"
            ),
        )
    )


def _find_cross_component_edges(unsettled: DataFrame, threshold: float) -> DataFrame:
    """The pairs of roots whose components have similar lines in a bucket.

    Two lines differ in just those shingles in which only one of them differs from the pivot. Their
    parities rule out most pairs before these are counted, and never a similar one.
    """
    visitors = unsettled.filter("outside").select(
        "*", *aliased_columns(part="explode(sequence(1, parts))")
    )
    hosts = unsettled.select(
        "*", *aliased_columns(part="pmod(xxhash64(node), parts) + 1")
    )
    differing = """size(one.difference) + size(other.difference)
        - 2 * size(array_intersect(one.difference, other.difference))"""
    may_be, are = (
        meets_jaccard_threshold("one.size + other.size", count, threshold)
        for count in (
            symmetric_difference_lower_bound("one.parity", "other.parity"),
            differing,
        )
    )
    return (
        visitors.alias("one")
        .join(hosts.alias("other"), ["bucket", "part"])
        .filter(f"(one.root < other.root OR NOT other.outside) AND {may_be} AND {are}")
        .select("one.root", "other.root")
    )


def _select_lines_to_keep(
    lines: DataFrame, candidates: DataFrame, roots: DataFrame
) -> DataFrame:
    """For each document the numbers of its lines that are the first of their component."""
    rooted = candidates.join(roots, "node", "left").select(
        "node",
        *aliased_columns(
            root="coalesce(root, node)", place=f"struct({', '.join(_LINE_KEY)})"
        ),
    )
    placed = with_group_totals(rooted, ["root"], "node", first=("min", "place"))
    later = (
        placed.filter("place > first")
        .select("place.*")
        .withColumnRenamed("line_no", "later")
    )
    return (
        lines.select(*_LINE_KEY)
        .unionByName(later, allowMissingColumns=True)
        .repartition(*ROW_KEY)
        .groupBy(*ROW_KEY)
        .agg(
            *aliased_columns(
                kept="array_except(collect_list(line_no), collect_list(later))"
            )
        )
    )


def _filter_lines(kept: str) -> str:
    """An array of one struct, with what is left of a text that keeps these and its blank lines."""
    others = f"array_except(numbers, coalesce({kept}, array()))"
    outcome = r"""array(struct(
        bigint(size(lines)) AS n_lines,
        removed AS removed_lines,
        array_join(transform(array_except(numbers, removed), no -> lines[no]), '\n') AS text))"""
    outcome = let("removed", f"filter({others}, no -> lines[no] RLIKE {WORD})", outcome)
    return let("lines", _LINES, let("numbers", "sequence(0, size(lines) - 1)", outcome))
