"""Test the streaming audit against a reference that applies the filters in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from candleflow.llm import filter_audit
from candleflow.llm.filter_audit import FilterAudit
from candleflow.llm.tables import stream_table
from tests.builders import make_arrow_table
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

DOCS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
LABELS = [
    *((n, n % 2, int(n % 3 == 0)) for n in range(0, 300, 5)),
    (10, 1, None),
    (None, 1, 1),
]


def get_failed_filters(doc_id, text, rows):
    words = text.encode().split()
    lower_id_rows = (
        row
        for row in rows
        if row[0] is not None and (doc_id is None or row[0] < doc_id)
    )
    failed_by_filter = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search(r"[#$%&*|]", text),
        "E": any((row[1] or "") == text for row in lower_id_rows),
    }
    return {name for name, failed in failed_by_filter.items() if failed}


def reference_report(rows):
    good_ids, toxic_ids = (
        {row[0] for row in LABELS if row[n] == 1} - {None} for n in (1, 2)
    )
    filter_results = [
        (doc_id, lang or "", get_failed_filters(doc_id, text or "", rows))
        for doc_id, text, lang in rows
    ]
    report, shapley = [], Counter()
    for partition in {lang for _, lang, _ in filter_results}:
        docs = [
            (doc_id, failures)
            for doc_id, lang, failures in filter_results
            if lang == partition
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, name in enumerate(order, 1):
                removed_ids = [
                    doc_id for doc_id, failures in remaining if name in failures
                ]
                remaining = [
                    (doc_id, failures)
                    for doc_id, failures in remaining
                    if name not in failures
                ]
                num_redundant = sum(name in failures for _, failures in docs) - len(
                    removed_ids
                )
                num_exclusive = sum(failures == {name} for _, failures in docs)
                removed_label_counts = (
                    sum(doc_id in ids for doc_id in removed_ids)
                    for ids in (good_ids, toxic_ids)
                )
                report.append(
                    (
                        partition,
                        order,
                        step,
                        len(remaining),
                        len(removed_ids),
                        num_redundant,
                        num_exclusive,
                        *removed_label_counts,
                    )
                )
                shapley[partition, name] += len(removed_ids)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in report)


class StreamingAuditHarness:
    """Write documents to Parquet files and stream them into an audit, one file per micro-batch."""

    def __init__(self, spark, base_dir, **options):
        self.spark = spark
        self.files = base_dir / "documents.parquet"
        self.rows = []
        self.files.mkdir()
        self.audit = FilterAudit(spark, str(base_dir / "audit"), **options)

    def add(self, rows):
        records = [dict(zip(("doc_id", "text", "lang"), row)) for row in rows]
        file_index = len(list(self.files.iterdir()))
        pq.write_table(
            make_arrow_table(DOCS_SCHEMA, records), self.files / f"{file_index}.parquet"
        )
        self.rows += rows

    def report(self):
        reader = self.spark.readStream.schema(DOCS_SCHEMA).option(
            "maxFilesPerTrigger", 1
        )
        labels_df = self.spark.createDataFrame(
            LABELS, "doc_id BIGINT, quality INT, toxic INT"
        )
        docs_df = with_conflicting_columns(reader.parquet(str(self.files))).selectExpr(
            "*", "7 AS part"
        )
        self.audit.update(docs_df, labels_df, expected_docs=10_000 * len(self.rows))
        return sorted(map(tuple, self.audit.report().collect()))


def make_mixed_rows():
    rng = random.Random(1)
    mutations = [
        str,
        str.upper,
        lambda text: f"{text} {text}\t{text}",
        lambda text: f"{text} |",
    ]
    texts = [generate_text(n, rng.choice((30, 199, 200, 260))) for n in range(60)]
    texts = [rng.choice(mutations)(rng.choice(mutations)(text)) for text in texts]
    texts += [
        "a A a A",
        "a a a b",
        "a a a a b",
        "ABC" + "é" * 97,
        "ABC" + "é" * 96,
        "x\xa0y",
    ]
    texts += [texts[0]] * 30
    return [
        (n, rng.choice(texts), rng.choice(("en", "de", "", None))) for n in range(300)
    ]


def test_late_arriving_lower_ids_retract_earlier_counts(spark, tmp_path):
    harness = StreamingAuditHarness(spark, tmp_path)
    rows = make_mixed_rows()
    harness.add(rows[200:] + [(*row, "fr") for row in make_edge_case_rows()])
    assert harness.report() == reference_report(harness.rows)
    assert harness.audit.changes().filter("retracted > 0").isEmpty()

    harness.add(rows[100:200] + [(None, rows[0][1], "fr"), (9_006, "twice over", "en")])
    harness.add(rows[:100] + rows[:5] + [(-1, "twice over", "new")])
    assert harness.report() == harness.report() == reference_report(harness.rows)
    assert not harness.audit.changes().filter("retracted > 0 AND part = 'fr'").isEmpty()


def test_batch_replay_after_failure_is_idempotent(spark, tmp_path, monkeypatch):
    harness = StreamingAuditHarness(spark, tmp_path)
    rows = make_mixed_rows()
    original_append = filter_audit.append_batch
    harness.add(rows[150:])
    harness.add(rows[:150])

    def fail_after_second_batch(changes_df, output_dir, batch_id):
        original_append(changes_df, output_dir, batch_id)
        assert batch_id == 0, "made-up stop"

    with monkeypatch.context() as patch, pytest.raises(Exception, match="made-up stop"):
        patch.setattr(filter_audit, "append_batch", fail_after_second_batch)
        harness.report()
    assert harness.report() == reference_report(harness.rows)


def test_marks_all_but_lowest_id_as_duplicates_within_batch():
    ids = list(range(5_000, 0, -1))
    batch = pa.record_batch(
        {"part": [""] * 5_000, "doc_id": ids, "text": [b"same"] * 5_000}
    )
    [metrics] = filter_audit._compute_batch_metrics(iter([batch]))
    assert [row["doc_id"] for row in metrics.to_pylist() if not row["is_copy"]] == [1]


def test_custom_filters(spark, tmp_path):
    harness = StreamingAuditHarness(
        spark, tmp_path, filters={"L": "n_chars > 3"}, copy_filter="X", part="id"
    )
    harness.add([(1, "long", None), (2, "long", None), (3, "ok", None)])
    assert [row[:5] for row in harness.report()] == [
        ("own", "LX", 1, 1, 2),
        ("own", "LX", 2, 1, 0),
        ("own", "XL", 1, 2, 1),
        ("own", "XL", 2, 1, 1),
    ]
    with pytest.raises(ValueError, match="letter"):
        FilterAudit(spark, str(tmp_path), copy_filter="A")


def test_empty_input(spark, tmp_path):
    harness = StreamingAuditHarness(spark, tmp_path)
    harness.add([])
    assert stream_table(spark, str(tmp_path), "documents").isStreaming
    assert harness.report() == []


def test_uses_off_heap_state_store_and_restores_session_config(spark, tmp_path):
    harness = StreamingAuditHarness(spark, tmp_path)
    harness.add([(2, "same", "en"), (1, "same", "de")])
    assert harness.report() == reference_report(harness.rows)
    assert list(tmp_path.glob("audit/progress/state/0/*/1.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
