"""Configuration shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame

from pricelake.llm.corpus import tokenizer_file
from pricelake.llm.lattice import Vocabulary
from pricelake.llm.mixing import plan_mix, round_robin_weights
from pricelake.llm.packing import pack_documents
from pricelake.llm.tokens import Encoder

MIN_QUALITY = 0.3
LANGUAGE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_COPIES = 2

TOKENIZER_FILE = "word_bpe_49k.json"
SEPARATOR_ID = 1
SEQUENCE_TOKENS = 2048


def load_language_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the public vocabulary used for language identification."""
    return Vocabulary.from_rank_file(
        tokenizer_file(LANGUAGE_VOCABULARY_FILE, tokenizer_dir)
    )


def plan_source_mix(docs: DataFrame) -> DataFrame:
    """Run ``plan_mix`` with the recipe's source weights, target size and copy limit."""
    return plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_COPIES)


def pack(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``pack_documents`` with the recipe's tokenizer and sequence length."""
    encoder = Encoder(tokenizer_file(TOKENIZER_FILE, tokenizer_dir), SEPARATOR_ID)
    return pack_documents(docs, encoder, SEQUENCE_TOKENS)
