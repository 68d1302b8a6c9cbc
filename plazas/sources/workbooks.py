"""Ingest a folder of monthly ``.xlsx`` vacancy workbooks into one table.

Files are listed and read by Spark (``binaryFile``); each file is parsed inside
a task with ``mapInPandas``, so parallelism follows the number of workbooks and
no file passes through the driver. Parsing reads cell values only: shared and
inline strings, numbers, booleans, sparse cells, and Excel date serials in the
publication-date column. Headers are repaired by matching them loosely (case,
accents, spaces, dots and underscores ignored) to the vacancy columns.
"""

from __future__ import annotations

import datetime
import functools
import io
import re
import unicodedata
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Workbook header (folded: lower case, no accents, words joined by '_') -> column.
HEADER_COLUMNS = {
    "id": "vacancy_id",
    "pais": "country",
    "estado": "state",
    "area_amplia": "area",
    "titulo": "title",
    "fecha_de_publicacion": "posted_at",
    "educacion": "education_a",
    "educativo": "education_b",
    "salario_lo": "salary_lo",
    "salario_up": "salary_hi",
    "experiencia_yr": "experience_years",
    "competencias_demandadas": "hard_skills",
    "softskills_demandadas": "soft_skills",
    "programa": "program_codes",
    "trayecto": "track_codes",
}
TEXT_COLUMNS = list(HEADER_COLUMNS.values())

WORKBOOK_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet", T.StringType()),
        T.StructField("row_number", T.IntegerType()),
        *[T.StructField(c, T.StringType()) for c in TEXT_COLUMNS],
    ]
)

EXCEL_EPOCH = datetime.datetime(1899, 12, 30)


def fold_header(name: str) -> str:
    text = unicodedata.normalize("NFD", str(name))
    text = "".join(ch for ch in text if unicodedata.category(ch) != "Mn")
    return re.sub(r"[^0-9a-z]+", "_", text.lower()).strip("_")


@functools.cache
def _column_index(letters: str) -> int:
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{MAIN_NS}t"))


def _serial_to_text(value: str) -> str:
    when = EXCEL_EPOCH + datetime.timedelta(days=float(value))
    when = when.replace(microsecond=0) + datetime.timedelta(seconds=round(when.microsecond / 1e6))
    return when.strftime("%Y-%m-%d %H:%M:%S")


def _number_text(value: str) -> str:
    """Excel numbers as plain text: whole numbers without a decimal point."""
    try:
        number = float(value)
    except ValueError:
        return value
    if number.is_integer() and ("e" in value.lower() or value.endswith(".0")):
        return str(int(number))
    return value


def read_workbook(content: bytes, sheet: str | None = None) -> Iterator[tuple[str, int, dict]]:
    """(sheet name, row number, {folded header: text}) for every data row of one workbook."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        names = set(book.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in root.iter(f"{MAIN_NS}si")]
        workbook = ElementTree.fromstring(book.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship")}
        sheets = [(s.get("name"), targets[s.get(f"{REL_NS}id")]) for s in workbook.iter(f"{MAIN_NS}sheet")]
        if sheet is not None:
            sheets = [s for s in sheets if s[0] == sheet]
        else:
            sheets = sheets[:1]
        for name, target in sheets:
            path = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
            header: dict[int, str] = {}
            with book.open(path) as stream:
                for _, elem in ElementTree.iterparse(stream):
                    if elem.tag != f"{MAIN_NS}row":
                        continue
                    row_no = int(elem.get("r"))
                    values: dict[int, str] = {}
                    for cell in elem.iter(f"{MAIN_NS}c"):
                        kind = cell.get("t", "n")
                        v = cell.find(f"{MAIN_NS}v")
                        if kind == "s" and v is not None:
                            text = shared[int(v.text)]
                        elif kind == "inlineStr":
                            is_node = cell.find(f"{MAIN_NS}is")
                            text = _text_of(is_node) if is_node is not None else ""
                        elif v is None or v.text is None:
                            continue
                        elif kind == "b":
                            text = "TRUE" if v.text == "1" else "FALSE"
                        elif kind == "n":
                            text = _number_text(v.text)
                        else:
                            text = v.text
                        values[_column_index(cell.get("r").rstrip("0123456789"))] = text
                    elem.clear()
                    if not header:
                        header = {i: fold_header(h) for i, h in values.items()}
                        continue
                    record = {header[i]: text for i, text in values.items() if i in header}
                    if "fecha_de_publicacion" in record and re.fullmatch(r"[0-9]+(\.[0-9]+)?", record["fecha_de_publicacion"]):
                        record["fecha_de_publicacion"] = _serial_to_text(record["fecha_de_publicacion"])
                    yield name, row_no, record


def _parse_files(sheet: str | None):
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                out = []
                for name, row_no, record in read_workbook(content, sheet):
                    out.append((path, name, row_no, *map(record.get, HEADER_COLUMNS)))
                if out:
                    yield pd.DataFrame(out, columns=WORKBOOK_SCHEMA.fieldNames())
    return parse


def ingest_workbooks(spark: SparkSession, folder: str, sheet: str | None = None) -> DataFrame:
    """All data rows of the ``.xlsx`` workbooks in ``folder`` (first sheet unless ``sheet`` is named).

    Columns: source_file, sheet, row_number, then the vacancy columns with
    ``vacancy_id`` as a long and ``posted_at`` as a timestamp; other values stay
    text for the conform step.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )
    rows = files.mapInPandas(_parse_files(sheet), WORKBOOK_SCHEMA)
    date_text = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
    posted = F.when(F.col("posted_at").rlike(date_text), F.col("posted_at").try_cast("timestamp_ntz"))
    whole = F.col("vacancy_id").rlike(r"^[0-9]+$")
    return rows.select(
        "source_file",
        "sheet",
        "row_number",
        F.when(whole, F.col("vacancy_id").try_cast("long")).alias("vacancy_id"),
        *[F.col(c) for c in TEXT_COLUMNS[1:5]],
        posted.alias("posted_at"),
        *[F.col(c) for c in TEXT_COLUMNS[6:]],
    )
