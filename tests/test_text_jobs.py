"""Tests for the text-to-text jobs: exact output, sort order, and failure handling."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tallyway.jobs import co_ratings, reconcile, routes, text
from tallyway.operators.graph.search import NegativeCycleError
from tallyway.sources.lines import BYTE_ORDER_MARK, write_lines
from tallyway.sources.records import RejectedInputError
from tests.odd_tables import ASTRAL, EDGE_CASE_STAGED_LINES, WIDE
from tests.support import as_if_large, assert_rows_equal, read_output_lines, write_files

RATING_LINES = [
    "ann::M2::3::1",
    "ann::M10::1::2",
    "ann::M7::4",
    "bo::M7::2",
    "bo::M2::5",
    "cy::M2::1",
]
EDGE_LINES = [
    "S,A,4",
    "S,B,3",
    "A,B,2",
    "A,C,2",
    "B,C,7",
    "C,D,6",
    "D,S,4",
    "X,Y,6",
    "S,S,1",
]


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def given(tmp_path):
    return lambda lines: write_files(tmp_path / "in", data=lines)


def read_quarantine(spark, output_dir):
    return spark.read.parquet(str(output_dir / "_quarantine"))


class TestWordCount:
    def test_output_is_in_descending_byte_order_across_files(self, spark, given, out):
        bom_word = f"{BYTE_ORDER_MARK}x"
        lines = [" b  a ", "", "   ", "a\tb B b.", f"{WIDE} {ASTRAL} {bom_word} b"]
        with as_if_large(spark):
            text.count_words(spark, given(lines), str(out))
        counts = [
            (ASTRAL, 1),
            (WIDE, 1),
            (bom_word, 1),
            ("b.", 1),
            ("b", 2),
            ("a\tb", 1),
            ("a", 1),
        ]
        counts += [("B", 1), ("", 3)]
        assert len(list(out.glob("part-*"))) > 1
        assert read_output_lines(out) == [f"{word}\t{n}" for word, n in counts]
        assert_rows_equal(text.read_word_counts(spark, str(out)).drop("line"), counts)

    def test_preserves_leading_bom_in_word(self, spark, given, out):
        text.count_words(spark, given([f"a {BYTE_ORDER_MARK}a"]), str(out))
        counts_df = text.read_word_counts(spark, str(out)).drop("line")
        assert_rows_equal(counts_df, [("a", 1), (f"{BYTE_ORDER_MARK}a", 1)])

    def test_does_not_overwrite_existing_output(self, spark, given, out):
        write_files(out, earlier=["kept"])
        with pytest.raises(FileExistsError):
            text.count_words(spark, given(["a"]), str(out))
        assert [path.name for path in out.iterdir()] == ["earlier.txt"]


class TestCoRatings:
    def test_staged_records_are_sorted_by_user(self, spark, given, out):
        lines = [*RATING_LINES, "bo::M2::4.5", "short::M1", "bo::M(1)::2"]
        co_ratings.stage_pairs(spark, given(lines), str(out))
        output_lines = read_output_lines(out)
        assert output_lines[:4] == [
            "M10,M2::\t(ann, 1, 3)",
            "M10,M7::\t(ann, 1, 4)",
            "M2,M7::\t(ann, 3, 4)",
            "M2,M2::\t(bo, 4.5, 5)",
        ]
        assert sorted(output_lines[4:]) == [
            "M2,M7::\t(bo, 4.5, 2)",
            "M2,M7::\t(bo, 5, 2)",
        ]
        rejected_rows = [
            ("short::M1", "too_few_fields"),
            ("bo::M(1)::2", "reserved_character"),
        ]
        assert_rows_equal(
            read_quarantine(spark, out), [("data.txt", *row) for row in rejected_rows]
        )

    def test_grouping_trims_values_and_sorts_pairs(self, spark, given, out):
        co_ratings.group_staged_pairs(spark, given(EDGE_CASE_STAGED_LINES), str(out))
        rater_lists = [
            (" M1,M2", 1, "[(U3, 1, 2)]"),
            ("M1,M2", 4, "[(U2, 4.5, n/a),(U1, 3, 4),(U1, 3, 4),(, , )]"),
            ("a\t[(b", 1, "[(U4, 1, 2)]"),
        ]
        assert read_output_lines(out) == [
            f"{pair}\t{raters}" for pair, _, raters in rater_lists
        ]
        assert_rows_equal(co_ratings.read_rater_lists(spark, str(out)), rater_lists)
        assert read_quarantine(spark, out).count() == 5

    def test_pagination_splits_duplicates_across_pages(self, spark, given, out):
        lines = ["b::(u, 1, 1)", "a::(u, 1, 1)", "a::(w, 3, 3)", *["a::(v, 2, 2)"] * 3]
        with as_if_large(spark):
            co_ratings.group_staged_pairs(spark, given(lines), str(out), page_size=2)
        assert read_output_lines(out) == [
            "a\t[(w, 3, 3),(v, 2, 2)]",
            "a\t[(v, 2, 2),(v, 2, 2)]",
            "a\t[(u, 1, 1)]",
            "b\t[(u, 1, 1)]",
        ]

    def test_restart_reuses_completed_first_stage(self, spark, given, out, monkeypatch):
        def raise_interrupted(*_, **__):
            raise InterruptedError

        ratings_path = given(RATING_LINES)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(co_ratings, "list_fragments", raise_interrupted)
            co_ratings.co_ratings_in_two_stages(spark, ratings_path, str(out))
        assert [path.name for path in out.iterdir()] == ["out1"]

        monkeypatch.setattr(co_ratings, "stage_pairs", raise_interrupted)
        co_ratings.co_ratings_in_two_stages(spark, ratings_path, str(out))
        assert read_output_lines(out / "out2") == [
            "M10,M2\t[(ann, 1, 3)]",
            "M10,M7\t[(ann, 1, 4)]",
            "M2,M7\t[(bo, 5, 2),(ann, 3, 4)]",
        ]
        with pytest.raises(FileExistsError):
            co_ratings.co_ratings_in_two_stages(spark, given(RATING_LINES), str(out))

    def test_rejects_first_stage_with_different_inputs_or_options(
        self, spark, given, out
    ):
        ratings_path = given(RATING_LINES)
        other_path = write_files(out.parent / "other", data=RATING_LINES[:2])
        co_ratings.stage_pairs(spark, ratings_path, str(out / "out1"))

        def assert_rejected(path, **options):
            with pytest.raises(FileExistsError, match="was built for"):
                co_ratings.co_ratings_in_two_stages(spark, path, str(out), **options)

        assert_rejected(other_path)
        assert_rejected(ratings_path, strict=True)
        assert_rejected(given(RATING_LINES[1:]))

    def test_rejects_incomplete_first_stage(self, spark, given, out):
        write_files(out / "out1", partial=["M1,M2::\t(ann, 1, 3)"])
        with pytest.raises(FileExistsError):
            co_ratings.co_ratings_in_two_stages(spark, given(RATING_LINES), str(out))
        assert not (out / "out2").exists()

    def test_legacy_layout(self, spark, given, out):
        co_ratings.co_ratings_in_two_stages(
            spark,
            given(RATING_LINES),
            str(out),
            arrival_order=True,
            users_ascending=True,
        )
        assert read_output_lines(out / "out2") == [
            "M10,M2\t[(ann, 3, 1)]",
            "M10,M7\t[(ann, 1, 4)]",
            "M2,M7\t[(ann, 3, 4),(bo, 2, 5)]",
        ]

    def test_tuples_put_larger_movie_id_first(self, spark, given, out):
        lines = [*RATING_LINES, "bo::M2::+10", "bo::M3::4.5"]
        co_ratings.co_ratings_as_tuples(spark, given(lines), str(out), keep_table=True)
        assert sorted(read_output_lines(out)) == [
            "((M2,M10),[(ann, 3, 1)])",
            "((M2,M2),[(bo, 10, 5)])",
            "((M7,M10),[(ann, 4, 1)])",
            "((M7,M2),[(bo, 2, 10), (bo, 2, 5), (ann, 4, 3)])",
        ]
        assert co_ratings.read_tuple_table(spark, str(out)).count() == 4

    @pytest.mark.parametrize(
        "job",
        [
            co_ratings.stage_pairs,
            co_ratings.group_staged_pairs,
            co_ratings.co_ratings_as_tuples,
        ],
    )
    def test_strict_mode_writes_no_output_on_invalid_input(
        self, spark, given, out, job
    ):
        with pytest.raises(RejectedInputError, match="broken"):
            job(spark, given(["broken"]), str(out), strict=True)
        assert [path.name for path in out.parent.iterdir()] == ["in"]


class TestShortestPaths:
    @pytest.mark.parametrize("many_files", [False, True])
    def test_report_is_ordered_by_cost(self, spark, given, out, many_files):
        edges_path = given([*EDGE_LINES, "S,Z"])
        with as_if_large(spark):
            routes.shortest_paths(
                spark, "S", edges_path, str(out), many_files=many_files
            )
        expected = ["B,3,S-B", "A,4,S-A", "C,6,S-A-C", "D,12,S-A-C-D", "X,-1,", "Y,-1,"]
        assert read_output_lines(out) == expected
        assert (len(list(out.glob("part-*"))) > 1) == many_files
        assert_rows_equal(
            read_quarantine(spark, out), [("data.txt", "S,Z", "too_few_fields")]
        )

    def test_unknown_source_reports_all_nodes_unreachable(self, spark, given, out):
        routes.shortest_paths(spark, "S", given(["B,A,1"]), str(out))
        assert_rows_equal(
            routes.read_report(spark, str(out)), [("A", -1, ""), ("B", -1, "")]
        )

    def test_negative_cycle_requires_exhaustive_search(self, spark, given, out):
        edges_path = given(["S,A,1", "A,B,-3", "B,A,1"])
        with pytest.raises(NegativeCycleError):
            routes.shortest_paths(spark, "S", edges_path, str(out))
        assert not out.exists()
        routes.shortest_paths(spark, "S", edges_path, str(out), exhaustive=True)
        assert read_output_lines(out) == ["B,-2,S-A-B", "A,1,S-A"]


class TestCheckOutputs:
    def test_matches_files_by_name(self, spark, tmp_path, out):
        expected_path = write_files(
            tmp_path / "as approved", a=["x", "x", "y", "y"], **{"b +%": [""]}
        )
        actual_path = write_files(tmp_path / "run+1", a=["x", "Y"], c=["y"])
        result = reconcile.check_outputs(spark, expected_path, actual_path, str(out))
        assert result == reconcile.ReconciliationResult(
            passed=False, n_missing=3, n_unexpected=2
        )
        differences = [
            ("a.txt", "missing", "y"),
            ("a.txt", "missing", "y"),
            ("b +%.txt", "missing", ""),
            ("a.txt", "unexpected", "Y"),
            ("c.txt", "unexpected", "y"),
        ]
        assert_rows_equal(reconcile.read_differences(spark, str(out)), differences)

    def test_matches_by_relative_path_and_merges_part_files(self, spark, tmp_path, out):
        write_files(tmp_path / "old" / "a", same=["x"], **{"part-0": ["p", "q"]})
        write_files(tmp_path / "new" / "a", **{"part-1": ["q"], "part-2": ["p"]})
        write_files(tmp_path / "new" / "b", same=["x"])
        input_paths = f"{tmp_path}/old/", f"file://{tmp_path}/new"
        reconcile.check_outputs(spark, *input_paths, str(out), merge_parts=True)
        differences = [
            ("a/same.txt", "missing", "x"),
            ("b/same.txt", "unexpected", "x"),
        ]
        assert_rows_equal(reconcile.read_differences(spark, str(out)), differences)

    def test_reports_swapped_part_files_and_hidden_files(self, spark, tmp_path, out):
        write_files(
            tmp_path / "old" / "d", _totals=["t"], **{"part-a": ["p"], "part-b": ["q"]}
        )
        write_files(tmp_path / "new" / "d", **{"part-a": ["q"], "part-b": ["p"]})
        write_files(tmp_path / "new" / ".extra", plain=["e"], _inner=["i"])
        write_files(tmp_path / "new" / "_quarantine", marker=["m"])
        result = reconcile.check_outputs(
            spark, f"{tmp_path}/old", f"{tmp_path}/new", str(out)
        )
        differences = [
            ("d/_totals.txt", "missing", "t"),
            ("d/part-a.txt", "missing", "p"),
            ("d/part-b.txt", "missing", "q"),
            ("d/part-a.txt", "unexpected", "q"),
            ("d/part-b.txt", "unexpected", "p"),
            (".extra/plain.txt", "unexpected", "e"),
            (".extra/_inner.txt", "unexpected", "i"),
        ]
        assert not result.passed
        assert_rows_equal(reconcile.read_differences(spark, str(out)), differences)

    def test_reports_leading_bom_as_difference(self, spark, tmp_path, out):
        lines = {"old": f"{BYTE_ORDER_MARK}A,1,S-A", "new": "A,1,S-A"}
        for side, line in lines.items():
            write_lines(spark.range(1), F.lit(line), str(tmp_path / side))
        input_paths = (str(tmp_path / side) for side in lines)
        reconcile.check_outputs(spark, *input_paths, str(out), merge_parts=True)
        differences_df = reconcile.read_differences(spark, str(out)).select(
            "side", "line"
        )
        assert_rows_equal(
            differences_df, [("missing", lines["old"]), ("unexpected", lines["new"])]
        )

    def test_extra_lines_are_reported_without_failing(self, spark, tmp_path, out):
        expected_path = write_files(tmp_path / "approved", all=["x", "y"]) + "/all.txt"
        actual_path = write_files(tmp_path / "run", one=["y"], two=["x", "z"])
        assert reconcile.check_outputs(
            spark, expected_path, actual_path, str(out), ignore_names=True
        ).passed
        assert_rows_equal(
            reconcile.read_differences(spark, str(out)), [("", "unexpected", "z")]
        )
        assert json.loads((out / "verdict.json").read_text())["n_unexpected"] == 1
