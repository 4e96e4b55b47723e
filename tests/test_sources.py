"""Reading tab-separated extracts: quoting, embedded tabs and newlines, text
that looks like a null, leading zeros, empty fields, several files in path
order, and the optional sources."""

import pytest

from patentscope.operators import curation as cur
from patentscope.operators.dedup import source_prefix
from patentscope.sources import extracts as ex

# Invented rows.  The second title holds a quoted tab, doubled quotes and a
# newline; 'NA' is Namibia; an empty field is missing.
PATENT_TSV = (
    'patent_id\tpatent_title\tpatent_date\n'
    '04123456\tPlain title\t2019-02-05\n'
    '07000001\t"Tab\there, ""quoted"" and\nsecond line"\t2020-01-07\n'
    '07000002\t\t2021-06-01\n'
)
LOCATION_TSV = 'location_id\tdisambig_country\nL1\tNA\nL2\t\nL1\tUS\n'
ASSIGNEE_TSV = 'patent_id\tassignee_id\tassignee_sequence\n04123456\ta1\t0\n'


@pytest.fixture()
def tsv_dir(tmp_path):
    (tmp_path / f"{ex.PATENT}.tsv").write_text(PATENT_TSV, encoding="utf-8")
    (tmp_path / f"{ex.LOCATION}.tsv").write_text(LOCATION_TSV, encoding="utf-8")
    (tmp_path / f"{ex.ASSIGNEE}.tsv").write_text(ASSIGNEE_TSV, encoding="utf-8")
    return str(tmp_path)


def test_tsv_patents_keep_quotes_tabs_newlines_and_zeros(spark, tsv_dir):
    patents = cur.build_patents(ex.read_one(spark, tsv_dir, ex.PATENT, "tsv"))
    got = {r["patent_id"]: (r["title"], r["year"]) for r in patents.collect()}
    assert got == {"04123456": ("Plain title", 2019),
                   "07000001": ('Tab\there, "quoted" and\nsecond line', 2020),
                   "07000002": ("Unknown", 2021)}


def test_tsv_na_is_a_country_and_empty_is_missing(spark, tsv_dir):
    lookup = cur.location_country_lookup(ex.read_one(spark, tsv_dir, ex.LOCATION, "tsv"))
    assert {tuple(r) for r in lookup.collect()} == {("L1", "NA"), ("L2", "Unknown")}


def test_tsv_files_are_read_in_path_order(spark, tmp_path):
    folder = tmp_path / f"{ex.LOCATION}.tsv"
    folder.mkdir()
    (folder / "b.tsv").write_text("location_id\tdisambig_country\nL1\tUS\n", encoding="utf-8")
    (folder / "a.tsv").write_text("location_id\tdisambig_country\nL1\tDE\nL2\tFR\n", encoding="utf-8")
    lookup = cur.location_country_lookup(ex.read_one(spark, str(tmp_path), ex.LOCATION, "tsv"))
    assert {tuple(r) for r in lookup.collect()} == {("L1", "DE"), ("L2", "FR")}


def test_optional_sources_and_positional_names(spark, tsv_dir):
    assert ex.read_optional(spark, ex.extract_path(tsv_dir, ex.CPC, "tsv"), "tsv") is None
    assignees = ex.read_one(spark, tsv_dir, ex.ASSIGNEE, "tsv")
    assert {tuple(r) for r in cur.build_companies(assignees).collect()} == {("a1", "Unknown")}
    # The second column of this extract happens to be the id itself.
    assert {tuple(r) for r in cur.build_companies(assignees, positional_fallback=True).collect()} == {("a1", "a1")}


@pytest.mark.parametrize("n", [1, 4, 7, 50])
def test_tsv_prefix_is_the_first_rows_across_files(spark, tmp_path, n):
    folder = tmp_path / f"{ex.PATENT}.tsv"
    folder.mkdir()
    # Invented rows spread over three files; path order b < c < d.
    files = {"c.tsv": ["c1", "c2", "c3"], "b.tsv": ["b1", "b2"], "d.tsv": ["d1", "d2", "d3", "d4"]}
    for name, ids in files.items():
        (folder / name).write_text("patent_id\tpatent_title\n" + "".join(f"{i}\tT\n" for i in ids), encoding="utf-8")
    raw = ex.read_one(spark, str(tmp_path), ex.PATENT, "tsv")
    got = sorted(r["patent_id"] for r in source_prefix(raw.repartition(3), n).collect())
    everything = ["b1", "b2", "c1", "c2", "c3", "d1", "d2", "d3", "d4"]
    assert got == sorted(everything[:n])
