"""Tests for loading Word handbooks as registry versions. The corrupt document is synthetic."""

from __future__ import annotations

from auditloom.audit_pack import standard_rules
from auditloom.jobs.handbooks import load_handbooks
from auditloom.operators.handbooks import extract_rule_rows, with_version_diff
from auditloom.sources import tables
from auditloom.sources.word_tables import explode_cells, read_table_rows
from tests import brute_force
from tests.builders import (
    make_df,
    make_landing_file,
    values,
    make_docx,
    make_word_table,
)

HEADER = ["Rule ID", "Rule name", "Validation logic", "Severity", "Dimension"]


def make_handbook(file_id: int, *body: str, hours: float = 0) -> dict:
    return make_landing_file(
        file_id, f"functional-docs/{file_id}.DOCX", make_docx(*body), hours
    )


def test_cells_preserve_text_and_spans_and_ignore_nested_tables(spark):
    merged_cell = (
        '<w:tcPr><w:gridSpan w:val="2"/></w:tcPr><w:p><w:r><w:t>wide</w:t></w:r></w:p>'
    )
    multi_run_cell = "<w:p><w:r><w:t> a</w:t><w:tab/></w:r><w:r><w:t>&lt;b</w:t><w:br/></w:r></w:p><w:p/>"
    nested_table_cell = (
        f"<w:p><w:r><w:t>outer</w:t></w:r></w:p>{make_word_table(['inner'])}"
    )
    files_df = make_df(
        spark,
        tables.LANDING_FILES,
        *[
            make_handbook(
                1,
                make_word_table([merged_cell, ""], [multi_run_cell, nested_table_cell]),
            )
        ]
        * 2,
        make_handbook(2, "<w:p/>"),
        make_landing_file(3, "functional-docs/3.docx", b"PK broken"),
    )
    assert values(explode_cells(read_table_rows(files_df))) == [
        (1, 0, 0, 0, "wide", True),
        (1, 0, 0, 1, "wide", True),
        (1, 0, 0, 2, "", True),
        (1, 0, 1, 0, " a\t<b\n\n", True),
        (1, 0, 1, 1, "outer", True),
        (3, -1, -1, -1, None, False),
    ]


def test_irregular_header_mapping_matches_brute_force(spark):
    changelog = make_word_table(
        ["Version", "Date"], ["1", "May"], ["2", "June"], ["3", "July"]
    )
    documents = [
        make_handbook(
            1,
            changelog,
            make_word_table(HEADER, ["r1", " Two\u00a0 words "], ["", " "], ["r2"]),
        ),
        make_handbook(2, make_word_table(["x"], ["y"]), changelog, changelog),
        make_handbook(
            3,
            make_word_table(
                ["Name", "Rule (id)", "Logic name", "Data quality"], list("abcd")
            ),
        ),
        make_handbook(4, changelog, make_word_table(["Rule", "ID"], ["a", "b"])),
        make_handbook(5, make_word_table(HEADER)),
    ]
    rules_df = extract_rule_rows(
        read_table_rows(make_df(spark, tables.LANDING_FILES, *documents))
    )
    assert values(rules_df) == [
        (document["file_id"], *row.values())
        for document in documents
        for row in brute_force.rule_rows(
            brute_force.read_word_tables(document["content"])
        )
    ]


def test_registry_uses_latest_handbook_regardless_of_load_order(spark, warehouse):
    def load(*documents: dict) -> None:
        files_df = make_df(spark, tables.LANDING_FILES, *documents)
        load_handbooks(warehouse, files_df, standard_rules(spark))

    rows = [
        ["r015", "Not ahead", "", "Low"],
        ["R015", "Again"],
        ["X1", "", "Prose"],
        ["", "No id"],
    ]
    newer = make_handbook(2, make_word_table(HEADER, *rows), hours=2)
    older = make_handbook(
        1, make_word_table(HEADER, ["R015", "Not ahead"], ["R001", "Keyed"]), hours=1
    )
    load(newer, make_handbook(3, "<w:p/>", hours=3))
    load(older, newer)
    commits = warehouse.commits()
    load(older)

    assert warehouse.commits() == commits
    assert values(
        warehouse.read(tables.RULE_REGISTRY), "rule_id", "rule_name", "expression"
    ) == [
        ("R015", "Not ahead", "dr_test_date_dt > assessment_date"),
        ("X1", "Rule X1", "False"),
    ]
    rejected = values(warehouse.read(tables.REJECTED_FILES), "file_id", "reason")
    assert rejected == [(3, "no table with rule rows")]
    history_df = with_version_diff(
        warehouse.read(tables.REGISTRY_HISTORY),
        warehouse.read(tables.REGISTRY_VERSIONS),
    )
    assert values(
        history_df, "version", "rule_count", "added", "removed", "changed"
    ) == [
        (1, 2, ["R001", "R015"], [], []),
        (2, 4, ["X1"], ["R001"], ["R015"]),
    ]


def test_reads_main_document_part_with_non_default_name(spark):
    content = make_docx(make_word_table(["found"]), part="word/document2.xml")
    files_df = make_df(
        spark,
        tables.LANDING_FILES,
        make_landing_file(1, "functional-docs/1.docx", content),
    )
    assert values(explode_cells(read_table_rows(files_df)), "text", "readable") == [
        ("found", True)
    ]
