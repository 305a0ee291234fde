"""Production settings shared by the predefined queries and the corpus pipeline.

``labels`` is a table of reviewed documents, with a ``doc_id`` and the 0/1 flags ``quality`` and ``toxic``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.mixing import Mixture, fit_sampling_rates, train_domain_classifier
from tierflow.llm.packing import pack_documents
from tierflow.llm.quality import mark_quality
from tierflow.llm.tokenizing import TokenizerFile
from tierflow.operators.skew import join_lookup

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
MIXTURE = Mixture({"en": 0.50, "de": 0.18, "fr": 0.18, "es": 0.14})
OTHER_LANGUAGES = "other"


def mark_quality_from_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add quality columns to ``documents``, using those labeled good and not toxic as the trusted set."""
    return mark_quality(
        documents,
        labels.filter((F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)),
    )


def rate(
    documents: DataFrame, labels: DataFrame, mixture: Mixture = MIXTURE
) -> DataFrame:
    """Fit sampling rates with languages as domains, training on reviewed documents because their tags are reliable.

    Languages not listed in ``mixture`` are grouped into the OTHER_LANGUAGES domain, which can also be given a weight.
    """
    domain = F.when(~F.col("lang").isin(*mixture.weights), OTHER_LANGUAGES).otherwise(
        F.col("lang")
    )
    tagged = documents.select("doc_id", "text", domain.alias("domain"))
    reviewed_ids = labels.select(
        F.col("doc_id").cast(tagged.schema[0].dataType).alias("doc_id")
    )
    classifier = train_domain_classifier(
        join_lookup(tagged, reviewed_ids, ["doc_id"], "left_semi", sieve=True)
    )
    return fit_sampling_rates(documents, classifier, mixture)


def pack_corpus(documents: DataFrame) -> DataFrame:
    return pack_documents(documents, TokenizerFile.read(TOKENIZER_FILE), EOS_TOKEN_ID)
