"""Synthetic documents and pure-Python reference implementations of shared operator logic."""

import re
import string

from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING_NAMES = """block bucket chunk component copies count digest id ids kept key length license
    lines path quality rate row row_id score size spans start statistics value weight""".split()

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def with_clashing_columns(df):
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_random_text(rng, num_words, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def find_connected_components(ids, edges):
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}
