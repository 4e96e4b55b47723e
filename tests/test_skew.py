"""Hot keys: one inventor, one company, one location and one name each hold
about a third of the rows.  With broadcasts off and adaptive skew splitting
forced on, the sort-merge joins and aggregations split those keys across
tasks; the answers must still equal the SQL statements."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from patentscope import queries as q
from patentscope import expected_sql as sql
from patentscope.sources import extracts as ex
from tests.compare import assert_same_multiset, duck_over, norm, rows_of

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "16",
    # Split any key with more than 20 rows, so the hot keys really are salted.
    "spark.patentscope.skew.rowsPerSalt": "20",
}

NAMES = ["top_inventors", "top_companies", "top_countries", "inventor_name_patent_counts", "build_inventors",
         "company_country_patents", "patent_details", "top_inventors_per_country", "coinventor_pairs",
         "company_coassignment_pairs", "company_inventor_counts", "audit_foreign_keys", "inventor_share",
         "inventor_relocations", "company_yearly_trends"]


def write_skewed(root, n_patents=900, seed=11):
    """Made-up extracts with hot keys."""
    rng = random.Random(seed)
    pids = [f"{i:08d}" for i in range(n_patents)]
    pq.write_table(pa.table({"patent_id": pids, "patent_title": [f"T{i}" for i in range(n_patents)],
                             "patent_date": [f"20{10 + i % 12}-0{1 + i % 9}-1{i % 9}" for i in range(n_patents)]}),
                   os.path.join(root, f"{ex.PATENT}.parquet"))
    inv = {"patent_id": [], "inventor_id": [], "disambig_inventor_name_first": [],
           "disambig_inventor_name_last": [], "location_id": []}
    for p in pids:
        members = {"hot"} if rng.random() < 0.35 else set()
        members |= {f"i{rng.randrange(300)}" for _ in range(rng.randrange(1, 4))}
        for m in sorted(members):
            inv["patent_id"].append(p)
            inv["inventor_id"].append(m)
            name = ("", "") if m == "hot" or rng.random() < 0.3 else (f"F{m}", "L")
            inv["disambig_inventor_name_first"].append(name[0] or None)
            inv["disambig_inventor_name_last"].append(name[1] or None)
            inv["location_id"].append("metro" if rng.random() < 0.35 else f"loc{rng.randrange(40)}")
    pq.write_table(pa.table(inv), os.path.join(root, f"{ex.INVENTOR}.parquet"))
    asg = {"patent_id": [], "assignee_id": [], "disambig_assignee_organization": []}
    for p in pids:
        owners = {"big"} if rng.random() < 0.35 else set()
        owners |= {f"c{rng.randrange(60)}" for _ in range(rng.randrange(0, 3))}
        for o in sorted(owners):
            asg["patent_id"].append(p)
            asg["assignee_id"].append(o)
            asg["disambig_assignee_organization"].append(f"Org {o}")
    pq.write_table(pa.table(asg), os.path.join(root, f"{ex.ASSIGNEE}.parquet"))
    locs = ["metro"] + [f"loc{i}" for i in range(40)]
    pq.write_table(pa.table({"location_id": locs, "disambig_country": ["US"] + [f"C{i % 7}" for i in range(40)]}),
                   os.path.join(root, f"{ex.LOCATION}.parquet"))


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("skewed"))
    write_skewed(root)
    before = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield root, duck_over(root)
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


@pytest.mark.parametrize("name", NAMES)
def test_hot_keys_give_exact_answers(spark, skewed, name):
    root, con = skewed
    want = [tuple(norm(x) for x in r) for r in con.sql(getattr(sql, name.upper() + "_SQL")).fetchall()]
    assert_same_multiset(rows_of(getattr(q, name)(spark, root)), want)


def test_hot_keys_are_found_and_bounded(spark, skewed):
    from patentscope.operators import curation as cur
    from patentscope.operators.skew import key_load
    root, _ = skewed
    links = cur.inventor_links(ex.read_one(spark, root, ex.INVENTOR))
    load = {r["inventor_id"]: r["_salts"] for r in key_load(links, "inventor_id").collect()}
    assert load["hot"] > 10
    assert len(key_load(links, "inventor_id", per_salt=1, max_hot=5).collect()) == 5
