import random
import re

from acctrisk.llm import decontamination
from acctrisk.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, table


def compute_expected_overlap(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    def split_words(text):
        return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())

    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for i in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[i : i + 13]), set()).add(item_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for i in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(tuple(words[i : i + length])):
                    matched_positions.update(range(i, i + length))
                    matched_ids |= item_ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_ids),
                bool(matched_positions) and 20 * len(matched_positions) >= len(words),
            )
        )
    return results


def benchmark(spark, items):
    return with_conflicting_columns(table(spark, "item_id long, text string", items))


def test_overlap_matches_brute_force_for_all_item_lengths(either):
    rng = random.Random(0)
    items = [(n, generate_text(n, n)) for n in range(1, 31)] + [
        (40, generate_text(40, 60, 2)),
        (41, "ja " * 20),
        (42, generate_text(30, 20)),
    ]
    items += [
        (None, generate_text(50, 15)),
        (43, None),
        (44, "?!"),
        (30, generate_text(30, 30)),
        (45, "Größe É"),
    ]
    texts = [
        None,
        "",
        "ja " * 12,
        "ja " * 13,
        "Ja, " * 400,
        "größe É",
        "größe é",
        generate_text(50, 15),
    ]
    for seed in range(150):
        words = (rng.choice(items)[1] or "").split()
        excerpt = rng.choice([" ", ", ", "\n-"]).join(
            words[rng.choice([0, 0, 1, 5]) :][: 11 + seed % 9]
        )
        texts.append(
            f"{generate_text(100 + seed, seed % 20)} {excerpt.upper() if seed % 3 else excerpt} {generate_text(seed, 40, 2)}"
        )
    texts += [
        f"{generate_text(30, 30)} {generate_text(seed, 9)}" for seed in range(300, 380)
    ]
    rows = list(enumerate(texts))
    assert_rows_equal(
        find_contamination(documents(either, rows), benchmark(either, items)),
        compute_expected_overlap(rows, items),
    )


def test_handles_edge_case_rows_threshold_boundary_and_long_text(spark):
    item = generate_text(1, 13)
    valid_rows = [
        (1, f"{item} {generate_text(2, 247)}"),
        (2, f"{item} {generate_text(2, 248)}"),
    ]
    valid_rows += [(3, f"{generate_text(3, 250_000)} {item}"), (4, None)]
    docs_df = documents(spark, [*valid_rows, (None, item), valid_rows[0], (2, None)])
    benchmark_df = benchmark(spark, [(7, item)])
    expected = [
        (1, 260, 13, [7], True),
        (2, 261, 13, [7], False),
        (3, 250_013, 13, [7], False),
        (4, 0, 0, [], False),
    ]
    assert_rows_equal(find_contamination(docs_df, benchmark_df), expected)
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df), documents(spark, valid_rows[1:])
    )


def test_preamble_shared_by_all_items_does_not_cause_join_explosion(spark, monkeypatch):
    joined_dfs = []
    for name in ("lookup", "fan_out"):
        join = getattr(decontamination, name)
        monkeypatch.setattr(
            decontamination,
            name,
            lambda *args, join=join: joined_dfs.append(join(*args)) or joined_dfs[-1],
        )
    preamble = generate_text(1, 25)
    doc_row_counts = []
    rows = list(
        enumerate(
            f"{generate_text(seed, 9)} {preamble} {generate_text(seed + 999, 9)}"
            for seed in range(10, 210)
        )
    )
    rows.append((-1, f"{preamble} {generate_text(5003, 20)}"))
    for n_items in (10, 1000):
        items = [
            (item_id, f"{preamble} {generate_text(5000 + item_id, 20)}")
            for item_id in range(n_items)
        ]
        joined_dfs.clear()
        assert_rows_equal(
            find_contamination(documents(spark, rows), benchmark(spark, items)),
            compute_expected_overlap(rows, items),
        )
        doc_row_counts.append(
            sum(df.count() for df in joined_dfs if "doc_id" in df.columns)
        )
        assert (
            sum(df.count() for df in joined_dfs if "doc_id" not in df.columns)
            < len(rows) * n_items / 2
        )
    assert doc_row_counts[1] < 1.2 * doc_row_counts[0] < 30 * len(rows)


def test_empty_benchmark_produces_no_matches(spark):
    assert_rows_equal(
        find_contamination(documents(spark, ["a b"]), benchmark(spark, [])),
        [(0, 2, 0, [], False)],
    )
