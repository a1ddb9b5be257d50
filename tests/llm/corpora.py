"""Small synthetic corpora for the tests."""

import random

from pyspark.sql.functions import lit

from tests.helpers import frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """score lang_pred spans start length ids part row key digest text_hash document cut line
gate detections class_id block size seed found""".split()

SYLLABLES = {
    "en": "th he in er an re on at en nd ing sh wh ou ly".split(),
    "de": "sch ung keit ein ber tz pf ü ö ä ß ge ver lich au".split(),
    "es": "ción ez ñ ll rr ado ue os as ó í ja ga mente co".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "1234 5678 !!!",
    "It's THE end,isn't it?  <|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "été İstanbul ΣΊΣΥΦΟΣ ǅ J̌ ́x Größe, ÀÉÎ. ÿ×÷",
    "日本語のテキスト 🙂👍🏽 no break em\x1cfs\x85nel \x00nul �",
]


def words(count, seed, lang="en"):
    """Generate ``count`` synthetic words from a language's syllables."""
    rng = random.Random(f"{seed}{lang}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(count, seed, lang="en"):
    """Generate a synthetic text of ``count`` words."""
    return " ".join(words(count, seed, lang))


def documents(spark, rows, partitions=3):
    """Build a DataFrame from (doc_id, text[, lang]) tuples, adding ``CONFLICTING_COLUMNS``."""
    full_rows = [
        (
            doc_id,
            text,
            lang[0] if lang else None,
            None,
            None if text is None else len(text),
        )
        for doc_id, text, *lang in rows
    ]
    docs = frame(spark, DOCUMENT_SCHEMA, full_rows).repartition(partitions)
    return docs.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def make_edge_case_rows():
    """Return rows with edge-case and long texts, a duplicate row, a duplicate id and a null id."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(9_000, "long"),
                generate_text(70, "short"),
            ],
            start=-2,
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(20, "other")),
        (None, generate_text(30, "nameless")),
    ]
