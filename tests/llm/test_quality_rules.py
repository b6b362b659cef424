import re
from collections import Counter

from foldwright.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    filter_by_quality_rules,
)
from tests.llm.support import (
    make_corpus,
    get_valid_documents,
    make_edge_case_documents,
    make_random_text,
    split_words,
)
from tests.support import rows

RULES = QualityRules(max_line_documents=3, max_line_share=0.3)
MENU = "Home and more on page 1"
BANNER = make_random_text(50, 60)


def statistics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def make_documents_with_hosts():
    variants = [MENU, MENU.upper(), f" {MENU}\t", MENU.replace("1", "204")]
    return [
        *(
            (i, f"{line}\n{make_random_text(i, 30)}\n\n{line}", "a")
            for i, line in enumerate(variants)
        ),
        # Boilerplate removal leaves too few words in document 4 (by count) and 10 (by fraction).
        (4, f"{MENU}\n{make_random_text(4, 9)}", "a"),
        *(
            (10 + i, f"{BANNER}\n{make_random_text(10 + i, 14 + i)}", None)
            for i in range(4)
        ),
        # Not boilerplate: the line occurs in too few documents ("b") or too small a fraction ("c").
        *((20 + i, f"{MENU}\n{make_random_text(20 + i, 30)}", "b") for i in range(3)),
        *(
            (30 + i, f"{MENU * (i < 4)}\n{make_random_text(30 + i, 30)}", "c")
            for i in range(14)
        ),
        # Duplicate texts are counted once.
        *((50 + i, make_random_text(51, 30), "d") for i in range(9)),
    ]


def test_statistics_match_brute_force(spark):
    texts = [
        "a " * 5,
        "a " * 6,
        "a b c d e x a b c d e",
        "a\n a\na\n\n\na\r\n#*$%&|<>! 😀",
    ]
    texts += [
        f"{make_random_text(1, 5)} {make_random_text(2, num_words)} {make_random_text(1, 5)}"
        for num_words in (39, 40)
    ]
    documents = [*enumerate(texts), *make_edge_case_documents()]
    result_df = apply_quality_rules(make_corpus(spark, documents))
    expected = sorted(
        (doc_id, *statistics(text)) for doc_id, text in get_valid_documents(documents)
    )
    assert rows(result_df, *result_df.columns[:8]) == [
        (*row, not row[-1]) for row in expected
    ]


def test_removes_only_lines_exceeding_per_host_thresholds(spark, no_broadcast):
    rules = QualityRules(
        max_repeat_percent=100, max_line_documents=3, max_line_share=0.3
    )
    result_df = apply_quality_rules(
        make_corpus(spark, make_documents_with_hosts()), rules=rules
    )
    changed_df = result_df.filter("n_removed_lines > 0 OR NOT kept")
    assert rows(
        changed_df, "doc_id", "kept", "n_removed_lines", "n_words_left", "text"
    ) == [
        *((i, True, 2, 30, make_random_text(i, 30) + "\n") for i in range(4)),
        (4, False, 1, 9, make_random_text(4, 9)),
        *(
            (10 + i, i > 0, 1, 14 + i, make_random_text(10 + i, 14 + i))
            for i in range(4)
        ),
    ]


def test_filter_preserves_schema_and_returns_cleaned_text(spark):
    banner_docs = [
        document for document in make_documents_with_hosts() if document[2] is None
    ]
    corpus_df = make_corpus(spark, [*banner_docs, banner_docs[-1], (99, None)])
    filtered_df = filter_by_quality_rules(corpus_df, rules=RULES)
    assert filtered_df.dtypes == corpus_df.dtypes
    assert rows(filtered_df, "doc_id", "text", "kept") == [
        (10 + i, make_random_text(10 + i, 14 + i), "extra") for i in (1, 2, 3)
    ]
