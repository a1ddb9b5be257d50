"""Generate labelled training samples for the secret model from an unlabelled corpus."""

import random
import re
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, pmod, sequence, xxhash64

from viewmill.llm.arrays import rebatch
from viewmill.llm.jobs import store, select_texts
from viewmill.operators.frames import listed

# Common alphabets for secret keys: hex, base32, base36, base62, and standard and URL-safe base64.
_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Common source code words, so the model learns typical identifiers even from a prose-only corpus.
_CODE_WORDS = """
abstract access account adapter add address api application array async attribute auth backup base
batch buffer build builder byte cache callback change check child class client close code column
command component config configuration connection content context controller convert count create
current custom data database date default delete directory document download element enable engine
entry error event exception execute export factory field file filter find first format from function
get global group handle handler header helper http image implementation import index info init input
instance interface internal item java job json key last length level library limit line list
listener load local lock log main manager map max message method min mode model module name network
new next node number object of on open option order output package page parameter parse path policy
pool process project property provider proxy public query queue read record reference remove render
request resource response result retry row schema search security select server service session set
settings size source start state status stream string system table task test text thread time
timeout to type update url user util validate value version view widget window with worker write
"""

_WORD_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])(?:[A-Z]?[a-z]{1,40}|[A-Z]{1,40})(?![A-Za-z0-9])"
)
_NAMES_PER_TEXT = 40
_KEYS_PER_TEXT = 20
_CODE_TEXTS = 200


def build_labelled_samples(docs: DataFrame, sample_size: int = 5_000) -> DataFrame:
    """Materialize (``sample``, ``is_random``) rows from about ``sample_size`` distinct texts.

    Negative samples are the words in those texts, identifiers and paths built from them in common
    naming styles, and separator lines such as dashes. Positive samples are random strings drawn
    from the key alphabets. Texts are sampled by hash, so the output is deterministic for a corpus.
    """
    texts = select_texts(docs).select("text", xxhash64("text").alias("seed"))
    sampled_texts = texts.filter(pmod("seed", lit(max(1, docs.count()))) < sample_size)
    seeds = explode(sequence(lit(1).cast("long"), lit(_CODE_TEXTS))).alias("seed")
    code_texts = listed(docs.sparkSession, "text", [_CODE_WORDS]).select("text", seeds)
    source_texts = sampled_texts.unionByName(code_texts).distinct()
    return store(
        source_texts.mapInArrow(_generate_samples, "sample string, is_random boolean")
    )


def _generate_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        negatives, positives = [], []
        for text, seed in zip(batch["text"], batch["seed"].to_pylist()):
            rng, words = random.Random(seed), list(
                dict.fromkeys(_WORD_PATTERN.findall(text.as_py()))
            )
            if words:
                negatives += words + [
                    _generate_identifier(words, rng) for _ in range(_NAMES_PER_TEXT)
                ]
            for alphabet in rng.choices(_ALPHABETS, k=_KEYS_PER_TEXT):
                positives.append("".join(rng.choices(alphabet, k=rng.randint(20, 64))))
        labels = [False] * len(negatives) + [True] * len(positives)
        yield pa.record_batch({"sample": negatives + positives, "is_random": labels})


def _generate_identifier(words: Sequence[str], rng: random.Random) -> str:
    if rng.random() < 0.02:
        return rng.choice("-_/+0xX") * rng.randint(3, 30)
    parts = rng.choices(words, k=rng.randint(2, 5))
    if rng.random() < 0.2:
        number = rng.choice(
            [rng.randint(0, 9), rng.randint(1, 31), rng.randint(1990, 2035)]
        )
        parts.insert(rng.randint(1, len(parts)), f"{number:0{rng.randint(1, 2)}d}")
    separator = rng.choice(["", "", "_", "_", "-", "/"])
    convert_case = rng.choice(
        [str.lower, str.upper, str.lower if separator else str.title, str.title]
    )
    return separator.join(map(convert_case, parts))
