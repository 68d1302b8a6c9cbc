"""Typing, stored tables, sources, feed ingestion and the feed stream."""

from __future__ import annotations

import json
import os
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import brute
import pandas as pd
import pytest
from compare import assert_rows, rules_of, table_rows, vacancy_rows
from conftest import read_pd
from pyspark.sql import functions as F

from plazas.operators.conform import TYPED_COLUMNS
from plazas.plans import loads
from plazas.sources import tables
from plazas.sources.feed import FEED_VACANCY_SCHEMA
from plazas.sources.store import read_current, write_load
from plazas.streaming import feed as stream


def typed_row(v, data_dir):
    return {
        **v,
        "posted_on": None if v["posted_at"] is None else pd.Timestamp(v["posted_at"]).date(),
        "salary_lo": brute.salary(v["salary_lo"]),
        "salary_hi": brute.salary(v["salary_hi"]),
        "experience_years": None if brute.experience(v["experience_years"]) is None else float(v["experience_years"]),
        "education": brute.normalize_education(v["education_a"], v["education_b"], rules_of(data_dir)),
    }


def test_conform_vacancies(spark, data_dir):
    expected = [tuple(typed_row(v, data_dir)[c] for c in TYPED_COLUMNS) for v in vacancy_rows(data_dir)]
    df = loads.conform_vacancies(spark, data_dir)
    assert df.columns == TYPED_COLUMNS
    assert_rows(df, expected, TYPED_COLUMNS)


def test_prepare_vacancy_view_replaces_on_rerun(spark, data_dir):
    keys = {(r["country"], r["state"]): r["geo_key"] for r in table_rows(data_dir, "state_keys")}
    cols = [*TYPED_COLUMNS[:16], "geo_key", *TYPED_COLUMNS[16:]]
    expected = []
    for v in vacancy_rows(data_dir):
        t = typed_row(v, data_dir)
        t["geo_key"] = keys.get((v["country"], v["state"]))
        expected.append(tuple(t[c] for c in cols))
    loads.prepare_vacancy_view(spark, data_dir)
    df = loads.prepare_vacancy_view(spark, data_dir)
    assert df.columns == cols
    assert_rows(df, expected, cols)


def test_monthly_batches_replace_their_month(spark, data_dir, tmp_path):
    typed = loads.typed_vacancies(spark, data_dir)
    months = sorted(r["batch"] for r in typed.select("batch").distinct().collect())
    root = str(tmp_path / "monthly")
    order = months + random.Random(3).sample(months, len(months) // 2)
    random.Random(5).shuffle(order)
    for i in range(0, len(order), 7):
        write_load(typed.filter(F.col("batch").isin(order[i : i + 7])), root, scope="batch")
    stored = read_current(spark, root, typed.schema, scope="batch")
    expected = [tuple(typed_row(v, data_dir)[c] for c in TYPED_COLUMNS) for v in vacancy_rows(data_dir)]
    assert_rows(stored, expected, TYPED_COLUMNS)

    # A load that fails part-way leaves the month as it was.
    month = months[0]
    failing = typed.filter(F.col("batch") == month).withColumn(
        "title", F.when(F.col("vacancy_id") % 2 == 0, F.raise_error(F.lit("stopped"))).otherwise(F.col("title"))
    )
    with pytest.raises(Exception):
        write_load(failing, root, scope="batch")
    again = read_current(spark, root, typed.schema, scope="batch")
    assert_rows(again, expected, TYPED_COLUMNS)


def test_load_monthly_batch_job(spark, data_dir):
    expected = [tuple(typed_row(v, data_dir)[c] for c in TYPED_COLUMNS) for v in vacancy_rows(data_dir)]
    loads.load_monthly_batch(spark, data_dir, batches=["2023-01"])
    assert_rows(loads.load_monthly_batch(spark, data_dir), expected, TYPED_COLUMNS)


def test_first_readable_source(spark, data_dir, tmp_path):
    broken = tmp_path / "broken.parquet"
    broken.write_text("not a parquet file")
    paths = [str(tmp_path / "missing.parquet"), str(broken), os.path.join(data_dir, "vacancies.parquet")]
    df = loads.load_first_readable_source(spark, data_dir, paths)
    cols = tables.RAW_VACANCY_SCHEMA.fieldNames()
    assert df.columns == cols
    assert_rows(df, [tuple(v[c] for c in cols) for v in vacancy_rows(data_dir)], cols)
    with pytest.raises(FileNotFoundError):
        loads.load_first_readable_source(spark, data_dir, paths[:2])


def test_lookup_validation(spark, data_dir, tmp_path):
    assert loads.load_program_catalog(spark, data_dir).count() == len(table_rows(data_dir, "program_catalog"))
    assert loads.load_state_keys(spark, data_dir).count() == len(table_rows(data_dir, "state_keys"))
    assert loads.load_boundaries(spark, data_dir).count() == len(table_rows(data_dir, "boundaries"))

    bad = str(tmp_path / "bad")
    os.makedirs(bad)
    cat = read_pd(data_dir, "program_catalog")
    pd.concat([cat, cat.head(1)]).to_parquet(os.path.join(bad, "program_catalog.parquet"))
    with pytest.raises(ValueError):
        tables.load_program_catalog(spark, bad)
    keys = read_pd(data_dir, "state_keys")
    dup = keys.head(1).assign(state="Otro nombre")
    pd.concat([keys, dup]).to_parquet(os.path.join(bad, "state_keys.parquet"))
    with pytest.raises(ValueError):
        tables.load_state_keys(spark, bad)
    b = read_pd(data_dir, "boundaries")
    coords = b.coordinates.iloc[0]
    ring = [list(xy) for xy in coords[0][0]][:-1]
    b.at[b.index[0], "coordinates"] = [[ring]]
    b.to_parquet(os.path.join(bad, "boundaries.parquet"))
    with pytest.raises(ValueError):
        tables.load_boundaries(spark, bad)


def feed_rows(data_dir):
    return list(table_rows(data_dir, "feed_records"))


def brute_number(v, places):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, str):
        return brute.salary(v) if places == 2 else brute.experience(v)
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
        if places == 2:
            d = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            return d if abs(d) < Decimal(10) ** 16 else None
        return d
    return None


def brute_ingest(data_dir):
    """(newest typed row per vacancy, quarantine rows)."""
    newest, quarantine = {}, []
    for m in feed_rows(data_dir):
        reason, _ = brute.parse_feed_message(m["payload"])
        if reason:
            quarantine.append((m["record_id"], m["portal"], m["fetched_at"], m["batch"], m["payload"], reason))
            continue
        obj = json.loads(m["payload"], parse_float=Decimal)
        text = {k: brute.feed_text(v if not isinstance(v, Decimal) else float(v)) for k, v in obj.items()}
        area = text.get("Area Amplia") if obj.get("Area Amplia") is not None else text.get("Area.Amplia")
        date = obj.get("Fecha de Publicacion")
        if date is None:
            date = obj.get("Fecha.de.Publicacion")
        exp = brute_number(obj.get("Experiencia_yr"), 1)
        row = {
            "vacancy_id": int(obj["ID"]),
            "country": text.get("Pais"), "state": text.get("Estado"), "area": area, "title": text.get("Titulo"),
            "posted_on": brute.feed_date(date),
            "education_a": text.get("Educacion"), "education_b": text.get("Educativo"),
            "salary_lo": brute_number(obj.get("Salario_lo"), 2), "salary_hi": brute_number(obj.get("Salario_up"), 2),
            "experience_years": None if exp is None else float(exp),
            "hard_skills": text.get("Competencias_demandadas"), "soft_skills": text.get("SoftSkills_demandadas"),
            "program_codes": text.get("Programa"), "track_codes": text.get("Trayecto"),
            "portal": m["portal"], "fetched_at": m["fetched_at"], "record_id": m["record_id"],
        }
        cur = newest.get(row["vacancy_id"])
        if cur is None or (row["fetched_at"], row["record_id"]) > (cur["fetched_at"], cur["record_id"]):
            newest[row["vacancy_id"]] = row
    return newest, quarantine


FEED_COLS = FEED_VACANCY_SCHEMA.fieldNames()
QUARANTINE_COLS = ["record_id", "portal", "fetched_at", "batch", "payload", "reason"]


def test_ingest_feed_and_quarantine(spark, data_dir):
    newest, quarantine = brute_ingest(data_dir)
    expected = [tuple(r[c] for c in FEED_COLS) for r in newest.values()]
    assert_rows(loads.ingest_feed_to_vacancies(spark, data_dir), expected, FEED_COLS)
    assert_rows(loads.ingest_feed_to_vacancies(spark, data_dir), expected, FEED_COLS)
    assert_rows(loads.feed_quarantine(spark, data_dir), quarantine, QUARANTINE_COLS)


def test_merge_feed_into_vacancies(spark, data_dir):
    newest, _ = brute_ingest(data_dir)
    cols = loads.MERGED_COLUMNS
    merged = {}
    latest = {}
    for v in vacancy_rows(data_dir):
        cur = latest.get(v["vacancy_id"])
        order = tuple((0, "") if v[c] is None else (1, v[c]) for c in v)
        if cur is None or v["fetched_at"] > cur[0]["fetched_at"] or (v["fetched_at"] == cur[0]["fetched_at"] and order < cur[1]):
            latest[v["vacancy_id"]] = (v, order)
    for vid, (v, _) in latest.items():
        t = typed_row(v, data_dir)
        merged[vid] = {**{c: t.get(c) for c in cols}, "source": "delivery"}
    for vid, r in newest.items():
        cur = merged.get(vid)
        if cur is None or r["fetched_at"] >= cur["fetched_at"]:
            merged[vid] = {**{c: r.get(c) for c in cols}, "source": "feed"}
    expected = [tuple(r[c] for c in cols) for r in merged.values()]
    assert_rows(loads.merge_feed_into_vacancies(spark, data_dir), expected, cols)
    assert_rows(loads.merge_feed_into_vacancies(spark, data_dir), expected, cols)


def test_feed_stream_survives_restart(spark, data_dir, tmp_path):
    feed = read_pd(data_dir, "feed_records").sort_values("record_id")
    source = tmp_path / "feed"
    source.mkdir()
    chunks = [feed.iloc[i : i + len(feed) // 5 + 1] for i in range(0, len(feed), len(feed) // 5 + 1)]
    tables_at = stream.FeedTables(str(tmp_path / "tables"))
    # First run sees two files, the restart sees the rest (one file per micro-batch).
    for i, chunk in enumerate(chunks[:2]):
        chunk.to_parquet(source / f"part-{i:03d}.parquet", index=False)
    stream.run_feed_stream(spark, str(source), tables_at, max_files_per_trigger=1)
    for i, chunk in enumerate(chunks[2:], start=2):
        chunk.to_parquet(source / f"part-{i:03d}.parquet", index=False)
    stream.run_feed_stream(spark, str(source), tables_at, max_files_per_trigger=1)
    stream.run_feed_stream(spark, str(source), tables_at, max_files_per_trigger=1)

    newest, quarantine = brute_ingest(data_dir)
    expected = [tuple(r[c] for c in FEED_COLS) for r in newest.values()]
    assert_rows(stream.feed_vacancies(spark, tables_at), expected, FEED_COLS)
    assert_rows(stream.feed_quarantine(spark, tables_at), quarantine, QUARANTINE_COLS)

    area = Counter((r["country"], r["area"], brute.month(r["posted_on"])) for r in newest.values())
    assert_rows(stream.monthly_area_counts(spark, tables_at), [(*k, n) for k, n in area.items()],
                ["country", "area", "month", "vacancies"])
    skills = Counter()
    for r in newest.values():
        if r["country"] is None or r["area"] is None:
            continue
        for kind, field in (("hard", "hard_skills"), ("soft", "soft_skills")):
            for s in brute.mentions(r[field]):
                skills[(r["country"], r["area"], kind, s)] += 1
    assert_rows(stream.skill_mention_counts(spark, tables_at), [(*k, n) for k, n in skills.items()],
                ["country", "area", "kind", "skill", "mentions"])


def test_stream_batch_is_not_cached_whole(spark, tmp_path, monkeypatch):
    from datetime import datetime

    from plazas.sources.tables import FEED_SCHEMA
    from plazas.streaming import feed as stream

    def cached():
        return spark.sparkContext._jsc.getPersistentRDDs().size()

    before, seen, upsert = cached(), [], stream.upsert

    def watched(*args, **options):
        seen.append(cached())
        return upsert(*args, **options)

    monkeypatch.setattr(stream, "upsert", watched)
    # Made-up messages.
    rows = [(n, "portal-sur", datetime(2023, 3, 9), "2023-03", f'{{"ID": {n}, "Pais": "Mexico"}}') for n in range(5)]
    tables = stream.FeedTables(str(tmp_path))
    stream.process_feed_batch(spark.createDataFrame(rows, FEED_SCHEMA), 0, tables)
    assert seen == [before]
    assert stream.monthly_area_counts(spark, tables).first()["vacancies"] == 5
