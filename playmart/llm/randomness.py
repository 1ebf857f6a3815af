"""Distinguish random strings from ordinary identifiers using two character-level Markov models.

Transitions in labelled samples are counted with a grouped aggregation. Their log-likelihood ratios
are then embedded as a constant array, so scoring needs only SQL functions.
"""

import json
import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    create_map,
    elt,
    explode,
    from_json,
    get,
    initcap,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sha2,
    split,
    substring,
    transform,
    translate,
    try_divide,
    unhex,
    upper,
    xxhash64,
)

from playmart.llm.batches import named

SAMPLE_DOCUMENTS = 200
MAX_SAMPLES = 30_000

# Words common in source code identifiers, which the model wouldn't learn from a prose corpus.
IDENTIFIER_WORDS = """
abstract access account action adapter address application array async attribute batch block buffer
build button cache callback channel check child class click client close column command component
config connection content context controller convert count create current customer data default
delete description device directory display document download element enable engine entry error
event exception execute export factory field file filter find first format framework function get
global group handler header helper identifier image import index initialize input insert instance
interface item job json key label language layout length library limit list listener load local
logger manager map max memory message method model module name network next node number object
offset open option order output package page parameter parse path payment pool position process
product project property provider public query queue read record remove render request resource
response result retry runtime schema search security select server service session set size source
start state status storage stream string support system table target task template test text thread
time timeout transaction type update user util validate value variable version view window worker
wrapper write
""".split()

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHARACTER_CLASSES)
_MIN_CODE_POINT = ord(min(_ALPHABET))
_NUM_CODE_POINTS = ord(max(_ALPHABET)) - _MIN_CODE_POINT + 1
# Interpolation weight of the character-class model, which smooths bigrams unseen in the samples.
_CLASS_SHARE = 0.25
_UNITS_PER_BIT = 100


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio (random vs. ordinary) of each character bigram, in bits."""

    bits: dict[str, float]

    def bits_per_character(self, value: Column) -> Column:
        """Return the mean log-likelihood ratio of a string of 2+ letters, digits or ``+/_-``."""
        characters = [
            chr(_MIN_CODE_POINT + offset) for offset in range(_NUM_CODE_POINTS)
        ]
        ratios = (
            self.bits.get(first + second, 0)
            for first in characters
            for second in characters
        )
        scores_json = json.dumps(
            [round(bits * _UNITS_PER_BIT) for bits in ratios], separators=(",", ":")
        )
        lookup_table = from_json(lit(scores_json), "array<bigint>")

        def sum_scores(scores: Column) -> Column:
            def add_score(acc: Column, bigram: Column) -> Column:
                first, second = (
                    F.ascii(substring(bigram, pos, 1)) - _MIN_CODE_POINT
                    for pos in (1, 2)
                )
                return acc + get(scores, first * _NUM_CODE_POINTS + second)

            return aggregate(
                _character_bigrams(value), lit(0).cast("bigint"), add_score
            )

        total = transform(array(lookup_table), sum_scores)[0]
        return try_divide(total, _UNITS_PER_BIT * (length(value).cast("bigint") - 1))


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both models to rows of ``value`` and ``is_random``; rows with a null are ignored.

    If either class has no samples, return an empty model that scores every bigram as zero.
    """
    bigrams = samples.select(
        "is_random", explode(_character_bigrams(col("value"))).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams.dropna().groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][bigram] = count
    if not all(counts.values()):
        return RandomnessModel({})
    p_random = _probabilities(counts[True])
    p_ordinary = _probabilities(counts[False])
    return RandomnessModel(
        {
            bigram: math.log2(p_random[bigram] / p_ordinary[bigram])
            for bigram in p_random
        }
    )


def generate_labelled_samples(
    docs: DataFrame,
    *,
    text_column: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS,
    max_samples: int = MAX_SAMPLES,
) -> DataFrame:
    """Generate up to ``max_samples`` samples per class for a corpus without labelled secrets.

    Ordinary samples are word triples in common naming styles, drawn from about ``sample_documents``
    documents and from ``IDENTIFIER_WORDS``. Random samples are their digests in common key
    encodings. Sampling is hash-based, so it doesn't depend on partitioning.
    """
    texts = docs.select(named(text_column).cast("string").alias("text"))
    n_buckets = texts.count() // sample_documents + 1
    sampled = texts.filter(f"pmod(xxhash64(text), {n_buckets}) = 0")
    phrases = regexp_extract_all("text", lit("(?:[A-Za-z]++[^A-Za-z]*+){1,3}"), 0)
    corpus_triples = sampled.select(explode(phrases).alias("stretch")).select(
        regexp_extract_all(lower("stretch"), lit("[a-z]+"), 0).alias("words")
    )
    vocabulary = split(lit(" ".join(IDENTIFIER_WORDS)), " ")
    word_indices = (
        pmod(xxhash64("id", lit(i)), len(IDENTIFIER_WORDS)).cast("int")
        for i in range(3)
    )
    identifier_triples = docs.sparkSession.range(max_samples // 3).select(
        array(*(get(vocabulary, index) for index in word_indices)).alias("words")
    )
    triples = (
        corpus_triples.union(identifier_triples)
        .distinct()
        .withColumn("lot", xxhash64("words"))
    )
    sampled_triples = triples.orderBy("lot").limit(max_samples)

    def choose_by_hash(variants: list[Column]) -> Column:
        return elt(pmod("lot", len(variants)).cast("int") + 1, *variants)

    value_by_label = create_map(
        lit(False),
        choose_by_hash(_naming_styles()),
        lit(True),
        choose_by_hash(_key_formats()),
    )
    return sampled_triples.select(explode(value_by_label).alias("is_random", "value"))


def _naming_styles() -> list[Column]:
    words = col("words")
    joined = [array_join(words, sep) for sep in ("", "_", "-", "/")]
    camel = array_join(transform(words, lambda word: initcap(word)), "")
    numbered = concat(joined[1], lit("_"), pmod(xxhash64("lot"), 2100).cast("string"))
    return [*joined, camel, camel, upper(joined[0]), upper(joined[1]), numbered]


def _key_formats() -> list[Column]:
    hex_digest = sha2(array_join("words", " "), 256)
    base64 = F.base64(unhex(hex_digest))
    alphanumeric = translate(base64, "+/=", "")
    short_hex = substring(hex_digest, 1, 24)
    case_variants = [
        upper(alphanumeric),
        lower(alphanumeric),
        short_hex,
        upper(short_hex),
    ]
    return [
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        alphanumeric,
        *case_variants,
    ]


def _character_bigrams(value: Column) -> Column:
    return regexp_extract_all(value, lit("(?=([A-Za-z0-9+/_-]{2}))"), 1)


def _probabilities(counts: Counter) -> dict[str, float]:
    """Return the smoothed transition probability P(second | first) of each bigram."""
    probabilities = {}
    for source_class in _CHARACTER_CLASSES:
        class_counts = [
            sum(counts[a + b] for a in source_class for b in target_class) + 1
            for target_class in _CHARACTER_CLASSES
        ]
        for first in source_class:
            first_count = sum(counts[first + second] for second in _ALPHABET)
            for target_class, count in zip(_CHARACTER_CLASSES, class_counts):
                p_class = count / sum(class_counts) / len(target_class)
                for second in target_class:
                    p_bigram = (counts[first + second] + p_class) / (first_count + 1)
                    probabilities[first + second] = p_bigram + _CLASS_SHARE * (
                        p_class - p_bigram
                    )
    return probabilities
