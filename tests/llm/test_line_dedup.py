import random

import pytest

from skyledger.llm import edit_distance, line_dedup, queries, segment_join
from skyledger.llm.edit_distance import bounded_edit_distance, within_edits
from skyledger.operators import joins
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, apply_random_edits, words
from tests.support import make_df, rows, write_rows

LETTERS = list("abcé😀 ")


def levenshtein(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (x != y)
            )
    return row[-1]


def brute_force(
    texts: list[str | None], max_edits: int = 2, min_length: int = 20, percent: int = 5
) -> list[tuple]:
    def is_duplicate(line: str, earlier: str) -> bool:
        meets_min_length = min(len(line), len(earlier)) >= min_length
        limit = max(max_edits, min(len(line), len(earlier)) * percent // 100)
        is_candidate = meets_min_length and abs(len(line) - len(earlier)) <= limit
        return line == earlier or is_candidate and levenshtein(line, earlier) <= limit

    seen, result = set(), []
    for doc_id, text in enumerate(texts):
        lines = [] if text is None else text.split("\n")
        retained_lines = []
        for line in lines:
            if not any(is_duplicate(line, earlier) for earlier in seen):
                retained_lines.append(line)
            if line.strip(" \t\v\f\r"):
                seen.add(line)
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


def test_bounded_edit_distance_matches_levenshtein_up_to_limit(spark):
    rng = random.Random(0)
    pairs = [("", "", 0), ("", "ab", 2), ("ab", "", 1)]
    for limit in [0, 1, 2, 5, 30, 61, 62, 63, 130, 300] * 150:
        a = rng.choices(LETTERS, k=rng.randrange(rng.choice([10, 130, 900])))
        a = rng.choice([a, a, a[:3] * (len(a) // 3)])
        b = apply_random_edits(
            rng, a, rng.randrange(rng.choice([9, 2 * limit + 3])), LETTERS
        )
        rotation = rng.choice([0, 0, rng.randrange(limit // 2 + 2)])
        pairs.append(("".join(a), "".join(b[rotation:] + b[:rotation]), limit))
    distances_df = make_df(spark, pairs, "a string, b string, most int").selectExpr(
        "*",
        "levenshtein(a, b)",
        f"{bounded_edit_distance('a', 'b', 'most')} AS distance",
        f"{within_edits('a', 'b', 'most')} AS is_within",
    )
    for a, b, limit, expected, distance, is_within in distances_df.collect():
        assert (distance, is_within) == (min(expected, limit + 1), expected <= limit), (
            a,
            b,
        )


@pytest.mark.parametrize("limit", [(2, 20, 5), (3, 7, 0)])
def test_dedup_matches_brute_force_across_line_lengths(spark, monkeypatch, limit):
    max_edits = limit[0]
    if max_edits == 3:
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(segment_join, "TILE_LINES", 5)
    rng = random.Random(max_edits)
    originals = [rng.choices(LETTERS, k=length) for length in range(5, 75)]
    lines = [
        "".join(
            apply_random_edits(rng, original, rng.randrange(max_edits + 2), LETTERS)
        )
        for original in originals * 3 + originals[30:31] * 60
    ]
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)
    ] + EDGE_CASE_TEXTS
    result = line_dedup.dedup_lines(make_corpus(spark, texts), *limit)
    assert rows(result) == brute_force(texts, *limit)


def test_skewed_groups_are_split_without_losing_matches(spark, monkeypatch):
    monkeypatch.setattr(segment_join, "CROWD_LINES", 30)
    monkeypatch.setattr(segment_join, "TILE_LINES", 6)
    rng = random.Random(5)
    fields = [
        rng.choices("abcdefghijklmnop😀é", k=rng.randrange(11)) for _ in range(300)
    ]
    lines = [f"your parcel {''.join(field)} is on its way" for field in fields]
    lines += [
        "".join(apply_random_edits(rng, line, rng.randint(1, 3), LETTERS))
        for line in lines[:50]
    ]
    cjk_chars = [chr(0x4E00 + offset) for offset in range(60)]
    for length in [4] * 90 + [3] * 30 + [2] * 10 + [1, 0]:
        lines.append(
            f"they differ in one short field: {''.join(rng.sample(cjk_chars, length))}"
        )
    assert rows(line_dedup.dedup_lines(make_corpus(spark, lines))) == brute_force(
        lines, 2, 20
    )


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    group_sizes = []
    original_verified = segment_join._verified

    def record_group_sizes(workspace, members):
        groups = members.selectExpr("explode(groups)").groupBy("col").count()
        group_sizes.extend(size for _, size in rows(groups))
        return original_verified(workspace, members)

    monkeypatch.setattr(segment_join, "_verified", record_group_sizes)
    rng = random.Random(6)
    order_ids = [rng.randbytes(10).hex() for _ in range(6000)]
    order_ids += [
        "".join(apply_random_edits(rng, order_id, 2, LETTERS))
        for order_id in order_ids[-300:]
    ]
    lines = [
        f"Thank you for your order. Its number is {order_id}. Please keep it."
        for order_id in order_ids
    ]
    duplicates_df = line_dedup.find_repeated_lines(make_corpus(spark, lines))
    assert rows(duplicates_df, "id") == [(doc_id,) for doc_id in range(6000, 6300)]
    assert max(group_sizes) < 40


def test_removed_lines_still_match_later_lines_and_emptied_documents_are_dropped(spark):
    texts = [
        "the quick brown fox jumps",
        "the quick brawn fax jumps\n\n",
        "short\nthe quack brawn fax lumps\nshirt",
        "",
    ]
    deduped_df = line_dedup.drop_repeated_lines(make_corpus(spark, texts))
    assert rows(deduped_df) == [(0, texts[0]), (2, "short\nshirt"), (3, "")]


def test_very_long_lines_are_compared_without_truncation(spark):
    middle = "".join(random.Random(0).choices(LETTERS, k=1_000_000))
    texts = [
        f"x{middle}x",
        f"{middle}yx",
        middle[:9000] + "y" * 500,
        middle[:9000] + "z" * 500,
    ]
    texts += ["=" * 100_000, "=" * 50_000 + "-" + "=" * 50_010]
    duplicates_df = line_dedup.dedup_lines(make_corpus(spark, texts)).filter(
        "n_removed = 1"
    )
    assert rows(duplicates_df, "doc_id") == [(1,), (5,)]


def test_near_duplicate_paragraph_is_removed_and_edit_limit_is_uncapped(
    spark, tmp_path
):
    rng = random.Random(7)
    paragraph = words(rng, 50)
    long_line = "".join(rng.choices(LETTERS, k=4000))
    texts = [
        " ".join(paragraph),
        " ".join([*paragraph[:20], "synonymous", *paragraph[21:]]),
        long_line,
    ]
    # Synthetic edits: replace every 20th character, plus one extra character in the last text.
    texts += [
        "".join(c if n % 20 != 9 else replacement for n, c in enumerate(long_line))
        for replacement in "XY"
    ]
    texts[-1] = f"Y{texts[-1][1:]}"
    write_rows(
        tmp_path / "documents.parquet",
        list(enumerate(texts)),
        "doc_id bigint, text string",
    )
    result = queries.deduplicated_lines(spark, str(tmp_path))
    assert rows(result.filter("n_removed > 0"), "doc_id") == [(1,), (3,)]


@pytest.mark.parametrize("percent", [5, 10])
def test_dedup_with_proportional_edit_limit_matches_brute_force(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(segment_join, "TILE_LINES", 5)
    monkeypatch.setattr(segment_join, "CHARACTERS_PER_PASS", 20_000)
    rng = random.Random(percent)
    originals = [
        rng.choices(LETTERS, k=n) for n in [*range(26, 66, 2), *range(66, 230, 11)]
    ]
    lines = [
        "".join(
            apply_random_edits(
                rng, line, rng.randrange(len(line) * percent // 100 + 3), LETTERS
            )
        )
        for line in originals * 4 + originals[21:22] * 30
    ]
    for length in (59, 60, 79, 80, 127, 180):
        line, padding = "".join(rng.choices(LETTERS, k=length)), "x" * (
            length * percent // 100
        )
        lines += [line, padding + line, line + padding, f"y{line}{padding.upper()}"]
    rng.shuffle(lines)
    texts = [
        "\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)
    ] + EDGE_CASE_TEXTS
    result = line_dedup.dedup_lines(make_corpus(spark, texts), percent=percent)
    assert rows(result) == brute_force(texts, 2, 20, percent)


def test_common_phrases_do_not_create_candidate_groups(spark, monkeypatch):
    group_sizes = []
    original_verified = segment_join._verified

    def record_group_sizes(workspace, members):
        groups = members.selectExpr("explode(groups)").groupBy("col").count()
        group_sizes.extend(size for _, size in rows(groups))
        return original_verified(workspace, members)

    monkeypatch.setattr(segment_join, "_verified", record_group_sizes)
    rng = random.Random(8)
    unique_suffixes = [
        " ".join(rng.randbytes(6).hex() for _ in range(20)) for _ in range(50)
    ]
    lines = [
        f"respectfully acknowledged construction instructions {suffix}"
        for suffix in unique_suffixes
    ]
    duplicates_df = line_dedup.find_repeated_lines(
        make_corpus(spark, lines + [f"{line}!" for line in lines])
    )
    assert rows(duplicates_df, "id") == [(doc_id,) for doc_id in range(50, 100)]
    assert set(group_sizes) == {2}


def test_both_segment_types_are_matched_to_probes_in_one_semi_join(spark):
    lines = make_corpus(spark, ["a line of several short words", "x" * 30]).toDF(
        "place", "line"
    )
    entries = segment_join._assign_length_classes(
        lines, segment_join.EditLimit(2, 5, 20)
    )
    plan = (
        segment_join._find_candidate_segments(entries)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.count("Join LeftSemi") == 1


def test_scattered_edits_and_unrelated_lines_skip_banded_fallback(spark, monkeypatch):
    monkeypatch.setattr(
        edit_distance, "_banded", lambda _: "bigint(raise_error(shorter))"
    )
    rng = random.Random(9)
    line, unrelated_line = (" ".join(words(rng, 300))[:1000] for _ in range(2))
    pairs = [
        (line, "".join(apply_random_edits(rng, line, 20, LETTERS)), True)
        for _ in range(20)
    ]
    pairs = make_df(
        spark,
        [*pairs, (line, unrelated_line, False)],
        "a string, b string, is_close boolean",
    )
    assert (
        rows(pairs, f"{within_edits('a', 'b', '50')} = is_close AS agrees")
        == [(True,)] * 21
    )


def test_duplicate_rows_have_the_same_lines_removed(spark):
    docs = make_corpus(spark, ["a shared line", "its own line\na shared line"])
    deduped_df = line_dedup.drop_repeated_lines(docs.union(docs))
    assert rows(deduped_df) == [(0, "a shared line")] * 2 + [(1, "its own line")] * 2


def test_single_machine_word_band_handles_pairs_above_and_below_limit(
    spark, monkeypatch
):
    for fallback_name in ("_banded", "_along_pieces"):
        monkeypatch.setattr(
            edit_distance, fallback_name, lambda *_: "bigint(raise_error(shorter))"
        )
    rng, pairs = random.Random(10), []
    for limit in [0, 1, 7, 8, 9, 25, 53, 54] * 250:
        alphabet = rng.choice(
            [LETTERS, list("a "), list("abcdefghijklmnopqrstuvwxyz\n\ufeff")]
        )
        a = rng.choices(alphabet, k=rng.randrange(rng.choice([10, 130, 700])))
        a = rng.choice([a, a, a[:5] * (len(a) // 5)])
        b = apply_random_edits(
            rng, a, rng.randrange(rng.choice([4, 2 * limit + 3])), alphabet
        )
        rotation = rng.choice([0, 0, limit // 2, -(limit // 2), limit // 2 + 1])
        prefix = rng.choices(alphabet, k=rng.choice([0, 0, 0, limit]))
        pairs.append(("".join(a), "".join(prefix + b[rotation:] + b[:rotation]), limit))
    distances_df = make_df(spark, pairs, "a string, b string, most int").selectExpr(
        "*",
        "levenshtein(a, b)",
        f"{bounded_edit_distance('a', 'b', 'most')} AS distance",
        f"{within_edits('b', 'a', 'most')} AS is_within",
    )
    for a, b, limit, expected, distance, is_within in distances_df.collect():
        assert (distance, is_within) == (min(expected, limit + 1), expected <= limit), (
            a,
            b,
        )


def test_scattered_edits_and_unrelated_lines_skip_multiword_banded_fallback(
    spark, monkeypatch
):
    monkeypatch.setattr(
        edit_distance, "_banded", lambda _: "bigint(raise_error(shorter))"
    )
    rng = random.Random(9)
    line, unrelated_line = (" ".join(words(rng, 600))[:2000] for _ in range(2))
    pairs = [
        (line, "".join(apply_random_edits(rng, line, 40, LETTERS)), True)
        for _ in range(20)
    ]
    pairs = make_df(
        spark,
        [*pairs, (line, unrelated_line, False)],
        "a string, b string, is_close boolean",
    )
    assert (
        rows(pairs, f"{within_edits('a', 'b', '100')} = is_close AS agrees")
        == [(True,)] * 21
    )
