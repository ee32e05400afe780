"""Streaming jobs resumed after a stop, fed in several files with redelivered
copies, end with the same result as the batch jobs over the whole table."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from zakatflow.operators import intake, reports
from zakatflow.sources import versions
from zakatflow.sources.tables import load_ledger, read_table
from zakatflow.streaming.admission_stream import disbursement_admission_stream
from zakatflow.streaming.intake_stream import payment_intake_stream
from zakatflow.streaming.live_report import live_collection_report

from .oracle import _norm


def rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def split(spark, root, name, parts, extra=None):
    """A source folder holding table ``name`` in ``parts`` files by seq or id range."""
    src = tempfile.mkdtemp(prefix="zakatflow-src-")
    df = read_table(spark, root, name)
    key = "seq" if "seq" in df.columns else "id"
    hi = df.agg(F.max(key)).first()[0]
    step = hi // parts + 1
    files = []
    for i in range(parts):
        part = df.filter((F.col(key) >= i * step) & (F.col(key) < (i + 1) * step))
        files.append(part)
    if extra is not None:
        files.append(extra(df))
    return src, files


def feed(src, name, frames):
    """Append each frame as one more file of the table folder."""
    for f in frames:
        f.coalesce(1).write.mode("append").parquet(os.path.join(src, name))


def in_folders(spark, root, name):
    """A source whose table ``name`` is the folder ``name.parquet`` with two files."""
    src = tempfile.mkdtemp(prefix="zakatflow-src-")
    read_table(spark, root, name).repartition(2).write.parquet(os.path.join(src, f"{name}.parquet"))
    return src


def test_live_report_reads_a_table_folder_with_suffix(spark, sf001):
    src = in_folders(spark, sf001, "payment")
    got = live_collection_report(spark, sf001, source=src, folder=tempfile.mkdtemp(prefix="zakatflow-state-"))
    want = reports.collection_report(load_ledger(spark, sf001, ["unit", "payment"])).drop("head", "sort_order")
    assert rows(got) == rows(want)


def test_intake_stream_reads_a_table_folder_with_suffix(spark, sf001):
    src = in_folders(spark, sf001, "payment_submission")
    got = payment_intake_stream(spark, sf001, source=src, folder=tempfile.mkdtemp(prefix="zakatflow-state-"))
    L = load_ledger(spark, sf001, ["payment_submission", "tariff", "unit", "staff", "payment", "payer", "donation"])
    assert rows(got) == rows(intake.payment_intake(L, L.payment_submission).outcomes)


def test_intake_stream_resumes_without_rebooking(spark, sf001):
    src, files = split(spark, sf001, "payment_submission", 3, extra=lambda df: df.filter(F.col("seq") % 7 == 0))
    state = tempfile.mkdtemp(prefix="zakatflow-state-")
    feed(src, "payment_submission", files[:2])
    payment_intake_stream(spark, sf001, source=src, folder=state, max_files=1)
    feed(src, "payment_submission", files[2:])
    got = payment_intake_stream(spark, sf001, source=src, folder=state, max_files=1)
    L = load_ledger(spark, sf001, ["payment_submission", "tariff", "unit", "staff", "payment", "payer", "donation"])
    want = intake.payment_intake(L, L.payment_submission).outcomes
    assert rows(got) == rows(want)


def test_files_of_a_dead_attempt_are_never_read(spark, sf001, monkeypatch):
    """An attempt that dies after writing its tables, before its commit record, leaves no trace in the results."""
    src, files = split(spark, sf001, "payment_submission", 2)
    state = tempfile.mkdtemp(prefix="zakatflow-state-")
    feed(src, "payment_submission", files)
    name_record = versions._manifest
    died = []

    def die_once(store, number):
        if not died:
            died.append(number)
            raise RuntimeError("stopped before the commit record")
        return name_record(store, number)

    monkeypatch.setattr(versions, "_manifest", die_once)
    with pytest.raises(Exception, match="stopped before"):
        payment_intake_stream(spark, sf001, source=src, folder=state)
    assert died and os.listdir(os.path.join(state, "data")) and not versions.numbers(spark, state)
    got = payment_intake_stream(spark, sf001, source=src, folder=state)
    L = load_ledger(spark, sf001, ["payment_submission", "tariff", "unit", "staff", "payment", "payer", "donation"])
    assert rows(got) == rows(intake.payment_intake(L, L.payment_submission).outcomes)


def test_live_report_counts_a_resent_payment_once(spark, sf001):
    def resent(df):
        return df.filter(F.col("id") % 9 == 0).withColumn("paid", (F.col("paid") + 1000).cast("decimal(18,2)"))

    src, files = split(spark, sf001, "payment", 3, extra=resent)
    state = tempfile.mkdtemp(prefix="zakatflow-state-")
    feed(src, "payment", files[:2])
    live_collection_report(spark, sf001, source=src, folder=state, max_files=1)
    feed(src, "payment", files[2:])
    got = live_collection_report(spark, sf001, source=src, folder=state, max_files=1)
    base = read_table(spark, sf001, "payment")
    latest = base.join(files[-1].select("id"), "id", "left_anti").unionByName(files[-1])
    L = load_ledger(spark, sf001, ["unit"]).replace(payment=latest)
    want = reports.collection_report(L).drop("head", "sort_order")
    assert rows(got) == rows(want)
