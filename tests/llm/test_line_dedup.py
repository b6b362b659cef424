import random
import re
from dataclasses import replace

import pytest

from foldwright.llm.line_dedup import LINE_SIMILARITY, remove_duplicate_lines
from foldwright.llm.line_shingles import compute_partial_minhashes, compute_lsh_buckets
from foldwright.llm.shingles import Shingles
from foldwright.operators.groups import filter_duplicate_keys
from tests.llm.support import (
    make_corpus,
    get_valid_documents,
    jaccard_at_least,
    make_edge_case_documents,
    make_random_text,
    replace_random_words,
    split_words,
)
from tests.support import (
    get_physical_plan,
    rows,
    brute_force_connected_components,
    table,
)


def shingles(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def brute_force_line_dedup(documents):
    first_seen = {}
    for doc_id, text in sorted(get_valid_documents(documents)):
        for line_no, line in enumerate(text.split("\n")):
            if normalized := " ".join(split_words(line)).lower():
                first_seen.setdefault(normalized, (doc_id, line_no))
    shingle_sets = {
        position: shingles(normalized) for normalized, position in first_seen.items()
    }
    roots = brute_force_connected_components(
        shingle_sets,
        lambda a, b: jaccard_at_least(shingle_sets[a], shingle_sets[b], 80),
    )
    expected = []
    for doc_id, text in get_valid_documents(documents):
        lines = dict(enumerate(text.split("\n")))
        removed = [
            line_no
            for line_no in lines
            if split_words(lines[line_no])
            and roots.get((doc_id, line_no)) != (doc_id, line_no)
        ]
        remaining_text = "\n".join(
            line for line_no, line in lines.items() if line_no not in removed
        )
        expected.append((doc_id, len(lines), removed, remaining_text))
    return sorted(expected)


def make_near_duplicate_documents():
    """Build documents from frequent-line variants, a similarity chain, and short or blank lines."""
    rng = random.Random(0)
    common_line = make_random_text(1, 50)
    chain_words = make_random_text(2, 200).split()
    lines = [common_line] * 30 + [
        replace_random_words(common_line, 1 + i % 5, i) for i in range(80)
    ]
    lines += [
        replace_random_words(replace_random_words(common_line, 4, 999), 1, i)
        for i in range(10)
    ]
    lines += [" ".join(chain_words[2 * i :][:40]) for i in range(30)]
    lines += [
        "Ok.",
        " ok. ",
        "OK!",
        "",
        "  ",
        "\r",
        common_line.upper(),
        common_line.replace(" ", "\t "),
    ]
    lines += [make_random_text(i, 12) for i in range(300, 330)]
    rng.shuffle(lines)
    return [(i, "\n".join(lines[i::25])) for i in range(25)]


def test_line_dedup_matches_brute_force(spark, no_broadcast, monkeypatch):
    monkeypatch.setattr("foldwright.llm.tiles.BLOCK_TEXTS", 8)
    documents = make_near_duplicate_documents() + make_edge_case_documents()
    assert rows(
        remove_duplicate_lines(make_corpus(spark, documents))
    ) == brute_force_line_dedup(documents)


@pytest.mark.parametrize("size", [25, 400])
def test_banding_finds_pairs_at_similarity_threshold(spark, size):
    lines = [
        make_random_text(seed, 90).replace(" ", "")[: int(size * fraction) + 7]
        for seed in range(1000)
        for fraction in (1.0, 0.8)
    ]
    bands = Shingles.of_characters(lines, 8).one_permutation_bands(
        LINE_SIMILARITY.banding, seed=0
    )
    buckets = [set(row) for row in bands]
    assert (
        sum(bool(left & right) for left, right in zip(buckets[::2], buckets[1::2]))
        >= 990
    )
    assert not any(left & right for left, right in zip(buckets[::2], buckets[2::2]))


@pytest.mark.parametrize("alphabet", [2, 200, 60_000])
def test_overlaps_are_exact_for_alphabets_of_any_size(alphabet):
    rng = random.Random(0)
    text = "".join(chr(0x10000 + rng.randrange(alphabet)) for _ in range(3000))
    lines = [text, text[:2000], text[1000:], text[::-1], text[:5]]
    expected = [
        [len(shingles(left) & shingles(right)) for right in lines] for left in lines
    ]
    assert Shingles.of_characters(lines, 8).overlaps().tolist() == expected


def test_finds_shared_buckets_with_single_numeric_sort_key(spark, monkeypatch):
    monkeypatch.setattr("foldwright.operators.groups.SEARCH_SHARE", 1.0)
    members_df = spark.range(300).selectExpr(
        "id AS node", "if(id < 100, id, 3) AS bucket"
    )
    shared_df = filter_duplicate_keys(members_df, "bucket", "node")
    assert re.search(r"\[bucket#\d+L ASC NULLS FIRST\]", get_physical_plan(shared_df))
    assert rows(shared_df) == [(node, 3) for node in (3, *range(100, 300))]


def test_split_buckets_preserve_links_without_python_udfs(
    spark, executed_plans, monkeypatch
):
    monkeypatch.setattr("foldwright.llm.line_dedup.PART_LINES", 4)
    # Synthetic pairs that are similar to each other, but not to the frequent line they start with.
    common_line = make_random_text(5, 60)
    near_duplicates = [
        f"{common_line} {make_random_text(600 + i, 20)}{suffix}"
        for i in range(40)
        for suffix in ".!"
    ]
    documents = list(enumerate([common_line] * 4 + near_duplicates))
    actual = rows(remove_duplicate_lines(make_corpus(spark, documents)))
    assert actual == brute_force_line_dedup(documents)
    assert len(executed_plans) > 1
    assert not re.findall(
        "Python|InArrow|Pandas|Cartesian|NestedLoop", "".join(executed_plans)
    )


@pytest.mark.parametrize(
    ("size", "letters"), [(25, "abc"), (25, "é語😀"), (400, "abc")]
)
def test_sql_lsh_buckets_find_pairs_at_similarity_threshold(spark, size, letters):
    translation_table = str.maketrans("abc", letters, " ")
    lines = [
        make_random_text(seed, 90).translate(translation_table)[
            : int(size * fraction) + 7
        ]
        for seed in range(1000)
        for fraction in (1.0, 0.8)
    ]
    lines_df = table(spark, "no int, line string", list(enumerate(lines)))
    buckets_df = compute_lsh_buckets(lines_df, ["no"], LINE_SIMILARITY)
    buckets = [set(line_buckets) for _, line_buckets in sorted(buckets_df.collect())]
    assert (
        sum(bool(left & right) for left, right in zip(buckets[::2], buckets[1::2]))
        >= 990
    )
    assert not any(left & right for left, right in zip(buckets[::2], buckets[2::2]))


@pytest.mark.parametrize("max_hashes", [64, 100])
def test_rank_pruning_does_not_change_buckets(spark, monkeypatch, max_hashes):
    # Synthetic lines of varying length, and repetitive lines with too few shingles for their length.
    lines = [
        "x",
        *(make_random_text(i, i) for i in range(1, 120)),
        make_random_text(0, 3000),
    ]
    lines += ["é語😀" * 400, f"{make_random_text(1, 9)} " * 30]
    lines_df = table(spark, "no int, line string", list(enumerate(lines)))
    similarity = replace(LINE_SIMILARITY, max_hashes=max_hashes)

    def collect_incomplete_ids_and_buckets():
        incomplete_df = (
            compute_partial_minhashes(lines_df, ["no"], similarity)
            .where("is_open")
            .select("no")
        )
        buckets_df = compute_lsh_buckets(lines_df, ["no"], similarity)
        return {row.no for row in incomplete_df.collect()}, dict(buckets_df.collect())

    incomplete_ids, buckets = collect_incomplete_ids_and_buckets()
    assert {len(lines) - 2, len(lines) - 1} <= incomplete_ids and len(
        incomplete_ids
    ) < 15
    monkeypatch.setattr("foldwright.llm.line_shingles.EARLY_RANKS", 10**6)
    assert collect_incomplete_ids_and_buckets() == (set(), buckets)
