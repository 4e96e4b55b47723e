"""The field classifier learns fields from words on held-out patents, and
predicts a field for every patent, labelled or not."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from patentscope.plans import field_classifier as clf
from patentscope.sources import extracts as ex

# Made-up vocabulary for the test: each field has its own telling words,
# mixed with words shared by all fields.
FIELD_WORDS = {
    "Computer technology": ["processor", "cache", "memory", "compiler", "kernel"],
    "Pharmaceuticals": ["peptide", "dosage", "tablet", "compound", "receptor"],
    "Engines and turbines": ["turbine", "blade", "combustion", "piston", "rotor"],
}
SHARED = ["system", "method", "device", "apparatus", "unit", "the", "with", "having"]


def write_tables(root, n=600, seed=7):
    rng = random.Random(seed)
    ids, titles, abstracts, w_ids, w_seq, w_titles = [], [], [], [], [], []
    fields = list(FIELD_WORDS)
    for i in range(n):
        pid = f"{i:08d}"
        field = fields[i % len(fields)]
        words = rng.choices(FIELD_WORDS[field], k=3) + rng.choices(SHARED, k=6)
        rng.shuffle(words)
        ids.append(pid)
        titles.append(" ".join(words[:4]).capitalize())
        abstracts.append(" ".join(words) if i % 10 else None)
        if i % 50 == 0:
            continue  # unlabelled patent
        w_ids += [pid, pid]
        w_seq += [0, 1]
        w_titles += [field + (" " if i % 7 == 0 else ""), fields[(i + 1) % len(fields)]]
    pq.write_table(pa.table({"patent_id": ids, "patent_title": titles, "patent_abstract": abstracts,
                             "patent_type": ["utility"] * n}), os.path.join(root, f"{ex.PATENT}.parquet"))
    pq.write_table(pa.table({"patent_id": w_ids, "wipo_field_sequence": w_seq, "wipo_field_title": w_titles}),
                   os.path.join(root, f"{ex.WIPO}.parquet"))


def test_held_out_accuracy_beats_the_majority_field(spark, tmp_path):
    write_tables(str(tmp_path))
    rows = clf.labelled_texts(ex.read_one(spark, str(tmp_path), ex.PATENT), ex.read_one(spark, str(tmp_path), ex.WIPO))
    predictions = clf.classify_fields(clf.train_field_classifier(rows), rows)
    report = clf.held_out_accuracy(predictions).first()
    assert report["patents"] > 50
    assert report["accuracy"] >= 0.9 > report["majority_share"]
    splits = {r["split"]: r["count"] for r in predictions.groupBy("split").count().collect()}
    assert splits["unlabelled"] == 12 and sum(splits.values()) == 600
    labels = {r["label"] for r in predictions.select("label").distinct().collect()}
    assert labels == set(FIELD_WORDS) | {None}
