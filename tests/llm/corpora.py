"""Small test corpora. All texts, names and numbers are synthetic."""

import base64
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.frames import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = {
    "aa": ("ka", "ti", "mo", "lu", "sa", "ne", "ri", "po"),
    "bb": ("sch", "ein", "ung", "ber", "ü", "tz", "ach", "en"),
    "cc": ("да", "ни", "ко", "ра", "ст", "ов", "ли", "же"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "Éa éa\xa0b c\x1cd\x85e",
    "a\x00b \x00",
    "😀 e\u0301 İSTANBUL ΟΔΟΣ ß ǅ ｆｕｌｌ 日本語 ١٢٣ ½",
    "\ufeffIt's <|endoftext|>they'LL  <|startoftext|> <|ENDOFTEXT|> a.,b ...  ",
    "12345 !!!",
    "x" * 3000,
    "ab " * 1500,
]

# Latin-script texts that match no labelled test language: random noise, base64 and Finnish.
OUTLIER_TEXTS = [
    "".join(random.Random(0).choices(string.ascii_lowercase + "    ", k=300)),
    base64.b64encode(random.Random(0).randbytes(200)).decode(),
    "Kylän pieni kauppa avaa ovensa joka aamu kahdeksalta, ja myyjä järjestää hyllyt ennen kuin"
    " ensimmäiset asiakkaat saapuvat. Iltapäivällä järvellä tuulee usein, joten kalastajat"
    " palaavat hyvissä ajoin rantaan ja ripustavat verkkonsa kuivumaan.",
]

# Names that collide with the operators' internal columns and lambda variables.
CONFLICTING_COLUMNS = (
    "key",
    "digest",
    "salt",
    "count",
    "size",
    "tokens",
    "spans",
    "span",
    "found",
    "gaps",
    "start",
    "end",
    "length",
    "piece",
    "ids",
    "score",
    "kept",
    "keep_id",
    "component_id",
    "trains",
    "whole",
    "lot",
    "place",
    "label",
    "lang_pred",
    "offset",
    "sequence_id",
    "docs",
    "listed",
    "weights",
    "word",
    "n",
    "form",
    "root",
    "runs",
    "collapsed",
    "n_words",
    "language",
    "perplexity",
    "reason",
)


def generate_text(seed, num_words, lang="aa"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def tokenize_lowercase(text):
    lower = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def assign_doc_ids(texts):
    """Key texts by unordered IDs that include negative values and the int64 extremes."""
    ids = [
        2**63 - 1,
        -(2**63),
        *random.Random(0).sample(range(-5000, 5000), len(texts)),
    ]
    return dict(zip(ids, texts))


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def documents(spark, texts):
    """Build a multi-partition DataFrame from texts keyed by ID, adding ``CONFLICTING_COLUMNS``."""
    rows = [(doc_id, text, None, None, None) for doc_id, text in texts.items()]
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).repartition(
        3
    )


def with_duplicate_and_null_rows(docs):
    """Return each row twice, plus one copy with a null text and one with a null ID."""
    without_text = docs.selectExpr("* EXCEPT (text)", "string(NULL) AS text")
    without_id = docs.selectExpr("* EXCEPT (doc_id)", "bigint(NULL) AS doc_id")
    return (
        docs.union(docs).unionByName(without_text).unionByName(without_id).coalesce(3)
    )


def write_documents(folder, texts, langs=None):
    """Write texts keyed by ID to ``documents.parquet`` in a folder and return the folder path."""
    columns = {
        "doc_id": pa.array(texts.keys(), pa.int64()),
        "text": pa.array(texts.values(), pa.string()),
        "lang": pa.array([(langs or {}).get(doc_id) for doc_id in texts], pa.string()),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.nulls(len(texts), pa.int64()),
        **{
            name: pa.array(["extra"] * len(texts), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    pq.write_table(pa.table(columns), folder / "documents.parquet")
    return str(folder)


def load_sample_texts(sample_data, scale="sf0.001"):
    columns = pq.read_table(sample_data / scale / "documents.parquet").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def collect_by_doc_id(df):
    """Collect rows into a dict keyed by ``doc_id``, asserting that the IDs are unique."""
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
