"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

import io
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from plazas.functions import numbers, text
from plazas.operators.ranking import check_k, top_k_with_ties
from plazas.sources.workbooks import ingest_workbooks

SYNONYMS = [
    ("Ingeniero", "Ingenieria"), ("Licenciado", "Licenciatura"), ("Tecnico", "Tecnica"),
    ("Practicante", "Practicas"), ("Universidad", "Licenciatura"), ("Universitario", "Licenciatura"),
    ("Pasante", "Practicas"), ("Tecnologo", "Tecnica"), ("Preparatoria", "Bachillerato"),
    ("Bachelor", "Licenciatura"), ("Bachelor Degree", "Licenciatura"), ("Engineer", "Ingenieria"),
    ("Technical", "Tecnica"), ("Engineer Degree", "Ingenieria"), ("High School", "Bachillerato"),
    ("Training Degree", "Practicas"), ("University Degree", "Licenciatura"), ("University", "Licenciatura"),
    ("Technical Degree", "Técnica"), ("Preparatoria Degree", "Bachillerato"), ("Technician", "Tecnica"),
    ("Technical Training", "Tecnica"),
]


@pytest.mark.parametrize(
    "a,b,expected",
    [
        ("Técnico", "Tecnólogo", "Tecnica"),
        (None, "Licenciado", "NA,Licenciatura"),
        (None, None, "NA"),
        ("University Degree", "Engineering", "Licenciatura,Ingenieriaing"),
        ("Bachelor Degree", "High School", "Licenciatura,Degree,Bachillerato"),
        ("Technical Degree", "Technician", "Tecnica,Degree"),
        ("Preparatoria", 'c("Ingeniero", "Pasante")', "Bachillerato,c,Ingenieria,Practicas"),
        ("Universidad", 'C("Licenciado", "Maestría")', "Licenciatura,Maestria"),
        ("CNC operador", None, "CNoperador,NA"),
        ("Técnico", "  técnico superior", "Tecnica,tecnico,superior"),
        ("", "", ""),
    ],
)
def test_normalize_education(spark, a, b, expected):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    got = df.select(text.normalize_education(F.col("a"), F.col("b"), SYNONYMS)).first()[0]
    assert got == expected


def test_fold_latin(spark):
    df = spark.createDataFrame([("Ñandú Ålborg çà ü ß ø Ω",)], "s string")
    assert df.select(text.fold_latin(F.col("s"))).first()[0] == "Nandu Alborg ca u ß ø Ω"


@pytest.mark.parametrize(
    "raw,salary,experience",
    [
        ("12000", Decimal("12000.00"), 12000.0),
        (" 12000.005 ", Decimal("12000.01"), 12000.005),
        ("-3.5", Decimal("-3.50"), -3.5),
        ("12,000", None, None),
        ("$ 12000", None, None),
        ("a convenir", None, None),
        ("NA", None, None),
        ("3 años", None, None),
        ("", None, None),
        (None, None, None),
        ("1e3", None, None),
        ("12.", None, None),
        ("99999999999999999999", None, 1e20),
    ],
)
def test_plain_numbers(spark, raw, salary, experience):
    df = spark.createDataFrame([(raw,)], "s string")
    row = df.select(
        text.plain_number(F.col("s"), "decimal(18,2)").alias("d"), text.plain_number(F.col("s"), "double").alias("x")
    ).first()
    assert row["d"] == salary
    assert row["x"] == experience


def test_half_even_mean_is_exact(spark):
    # sums in cents with counts: 12000.005 -> 12000.00 (tie to even), 12000.015 -> 12000.02
    rows = [(Decimal("24000.01"), 1), (Decimal("24000.03"), 1), (Decimal("-24000.01"), 1), (Decimal("10"), 3)]
    df = spark.createDataFrame(rows, "s decimal(20,2), n long")
    got = [r[0] for r in df.select(numbers.mean_half_even(F.col("s"), F.col("n"), 2, divisor=2)).collect()]
    assert got == [12000.0, 12000.02, -12000.0, 1.67]


@pytest.mark.parametrize(
    "field,mentions",
    [
        ("sql excel sql", ["sql", "excel", "sql"]),
        ("plc  cnc", ["plc", "", "cnc"]),
        (" sql ", ["", "sql", ""]),
        ("NA", None),
        ("na", ["na"]),
        (None, None),
        ("", [""]),
    ],
)
def test_skill_mentions(spark, field, mentions):
    df = spark.createDataFrame([(field,)], "s string")
    assert df.select(text.skill_mentions(F.col("s"))).first()[0] == mentions


@pytest.mark.parametrize(
    "field,items",
    [
        ("sql,excel, sql", ["", "excel", "sql"]),
        ("sql excel,", ["excel", "sql"]),
        ("sql,,", ["", "sql"]),
        ("  ", None),
        (None, []),
        ("NA", ["NA"]),
        ("SQL sql", ["SQL", "sql"]),
    ],
)
def test_basket_items(spark, field, items):
    df = spark.createDataFrame([(field,)], "s string")
    assert df.select(text.basket_items(F.col("s"))).first()[0] == items


@pytest.mark.parametrize(
    "title,words",
    [
        ("Analista de datos junior", ["analista", "datos", "junior"]),
        ("Analista De datos", ["analista", "de", "datos"]),
        ("Dev node.js c++ 100% $8,500.00 a/b x-y", ["dev", "node.js", "c", "100", "8,500.00", "b", "x", "y"]),
        ("¡Únete! ✨ Técnico", ["únete", "técnico"]),
        ("", []),
        (None, None),
    ],
)
def test_title_words(spark, title, words):
    df = spark.createDataFrame([(title,)], "s string")
    got = df.select(text.title_words(F.col("s"), ["de", "a", "la"])).first()[0]
    assert got == words


def test_trigrams_bridge_removed_words(spark):
    df = spark.createDataFrame([(["analista", "datos", "junior", "remoto"],), (["a", "b"],), (None,)], "w array<string>")
    got = [r[0] for r in df.select(text.word_ngrams(F.col("w"), 3)).collect()]
    assert got == [["analista datos junior", "datos junior remoto"], [], []]


def test_levels(spark):
    df = spark.createDataFrame([("Tecnica,Licenciatura",), ("NA",), ("Ingenieriaing",)], "e string")
    got = [r[0] for r in df.select(text.education_levels(F.col("e"))).collect()]
    assert got == [["Tecnica", "Licenciatura", "Todos"], ["Todos"], ["Ingenieria", "Todos"]]


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("g", "a", 5), ("g", "b", 5), ("g", "c", 3), ("g", "d", 1), ("h", "e", 1)], "g string, s string, n long")
    got = sorted((r.g, r.s, r.rank) for r in top_k_with_ties(df, "n", 1, by=["g"]).collect())
    assert got == [("g", "a", 1), ("g", "b", 1), ("h", "e", 1)]
    with pytest.raises(ValueError):
        check_k(0)


def _tiny_workbook() -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    sheet = (
        f'<worksheet xmlns="{main}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="inlineStr"><is><t>Área.Amplia</t></is></c>'
        '<c r="C1" t="inlineStr"><is><t>Fecha de Publicacion</t></is></c><c r="D1" t="inlineStr"><is><t>Salario_lo</t></is></c></row>'
        '<row r="2"><c r="A2"><v>4503599627476919</v></c><c r="B2" t="s"><v>1</v></c><c r="C2"><v>45000.5</v></c></row>'
        '<row r="4"><c r="A4"><v>7</v></c><c r="C4" t="inlineStr"><is><t>2023-02-01</t></is></c>'
        '<c r="D4" t="inlineStr"><is><t xml:space="preserve"> 12,000 </t></is></c></row>'
        "</sheetData></worksheet>"
    )
    sst = f'<sst xmlns="{main}"><si><t>ID</t></si><si><r><t>T</t></r><r><t>I</t></r></si></sst>'
    book = f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="Hoja1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


def test_ingest_workbooks(spark, tmp_path):
    # A made-up two-row workbook: shared, rich and inline strings, a date serial, a gap row.
    (tmp_path / "mayo.xlsx").write_bytes(_tiny_workbook())
    (tmp_path / "notes.txt").write_text("not a workbook")
    rows = sorted(ingest_workbooks(spark, str(tmp_path)).collect(), key=lambda r: r.row_number)
    assert [(r.row_number, r.vacancy_id, r.area, r.salary_lo) for r in rows] == [
        (2, 4503599627476919, "TI", None),
        (4, 7, None, " 12,000 "),
    ]
    assert str(rows[0].posted_at) == "2023-03-15 12:00:00"
    assert str(rows[1].posted_at) == "2023-02-01 00:00:00"
    assert rows[0].sheet == "Hoja1"


def test_slices(spark):
    from plazas.operators import slices

    rows = [
        ("Mexico", "Jalisco", "TI", "Tecnica,Licenciatura", "sql"),
        ("Mexico", "Sonora", "TI", "NA", "NA"),
        ("Colombia", "Jalisco", "TI", "Licenciatura", None),
        ("Mexico", "Jalisco", "Ventas", "Tecnica", "excel"),
    ]
    df = spark.createDataFrame(rows, "country string, state string, area string, education string, hard_skills string")
    assert slices.by_country(df, "Mexico").count() == 3
    assert slices.by_area_education(df, "TI", "Licenciatura").count() == 2
    assert slices.by_area_education(df, "TI", "Todos").count() == 3
    assert slices.by_states(df, ["Jalisco"]).count() == 3
    assert slices.by_states(df, []).count() == 0
    assert slices.with_skills(df, "hard").count() == 2


def test_latest_versions_ignore_session_time_zone(spark):
    import datetime

    from plazas.operators.quality import latest_versions

    # 02:30 on 2022-04-03 does not exist in Mexico City (clocks jump to 03:00).
    rows = [(1, "a", datetime.datetime(2022, 4, 3, 2, 30)), (1, "b", datetime.datetime(2022, 4, 3, 3, 30)),
            (2, "x", datetime.datetime(1969, 12, 31, 23, 59, 59))]
    df = spark.createDataFrame(rows, "vacancy_id long, title string, fetched_at timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Mexico_City", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = sorted((r.vacancy_id, r.title, r.copies) for r in latest_versions(df).collect())
            assert got == [(1, "b", 2), (2, "x", 1)], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_store_reads_newest_loads_under_any_root(spark, tmp_path):
    from plazas.sources.store import read_current, write_load

    # A root whose own path holds '=' and a space must not confuse partition parsing.
    root = str(tmp_path / "dt=2024" / "my table")
    df = spark.createDataFrame([("2023-01", "x", 1), ("2023-02", "y", 2)], "batch string, v string, n long")
    write_load(df, root, scope="batch")
    write_load(spark.createDataFrame([("2023-01", "z", 3)], df.schema), root, scope="batch")
    got = sorted(tuple(r) for r in read_current(spark, root, df.schema, scope="batch").collect())
    assert got == [("2023-01", "z", 3), ("2023-02", "y", 2)]
    snapshot = root + "_snapshot"
    write_load(df, snapshot, partition_by=["batch"])
    write_load(df.filter("n = 1"), snapshot, partition_by=["batch"])
    assert sorted(tuple(r) for r in read_current(spark, snapshot, df.schema).collect()) == [("2023-01", "x", 1)]
