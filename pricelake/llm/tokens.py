"""Encode full texts as token ids using a pretrained tokenizer file."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers import Tokenizer

from pricelake.llm.arrays import sizes_to_offsets, iter_batch_slices

ID_BYTES = 4
BYTES_PER_BATCH = 8 * 1024 * 1024

_WORD_CACHE_BYTES = 40 * 1024 * 1024
_WORDS_PER_CALL = 256
_PROBE_TEXT = " Don't  stop,\tit's 3.14\r\n(é!)\x0bnow\x0c.\n\nOr "


class _TextEncoder:
    """Encodes each text as token ids of the given NumPy dtype, packed into bytes."""

    def __init__(self, tokenizer: Tokenizer, id_type: str) -> None:
        self._tokenizer = tokenizer
        self._id_type = np.dtype(id_type)

    def ids(self, texts: pa.Array) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        id_lists = (encode([text.as_py()])[0].ids for text in texts)
        return pa.array(
            [np.array(ids, self._id_type).tobytes() for ids in id_lists], pa.binary()
        )


class _CachingWordEncoder(_TextEncoder):
    """A much faster equivalent of ``_TextEncoder`` for whitespace-insensitive tokenizers.

    Tokenises each distinct word once and caches the result until the cache reaches its size limit.
    """

    def __init__(self, tokenizer: Tokenizer, id_type: str) -> None:
        super().__init__(tokenizer, id_type)
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def ids(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.values.dictionary_encode()
        ids = self._looked_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _looked_up(self, words: pa.Array) -> pa.Array:
        indices = pc.index_in(self._known["word"], words)
        hit_indices = indices.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_indices] = False
        new_words = words.filter(is_miss)
        new_ids = self._tokenized(new_words)
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(indices.is_valid()).chunks, new_ids]
        )
        if len(new_words) and self._known.nbytes < _WORD_CACHE_BYTES:
            new_entries = pa.table([new_words, new_ids], schema=self._known.schema)
            self._known = pa.concat_tables([self._known, new_entries])
        return ids.take(
            np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        )

    def _tokenized(self, words: pa.Array) -> pa.Array:
        """Tokenise words in space-joined batches, mapping tokens back to words by offset."""
        token_counts, ids = [], bytearray()
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            encoded = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_ends = np.cumsum([len(word) + 1 for word in batch]) - 1
            word_indices = np.searchsorted(
                word_ends, [pos for pos, _ in encoded.offsets], side="right"
            )
            token_counts += np.bincount(word_indices, minlength=len(batch)).tolist()
            ids += np.array(encoded.ids, self._id_type).tobytes()
        byte_offsets = (sizes_to_offsets(token_counts) * self._id_type.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)


class Encoder:
    """Tokenises text columns into ids packed as little-endian unsigned integers.

    ``encode`` uses ``id_bytes`` bytes per id, the narrowest width that fits every id, which halves
    storage and shuffle size for most vocabularies. ``widen`` converts ids to ``ID_BYTES`` bytes.
    """

    def __init__(self, tokenizer_path: str, separator_id: int) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.id_bytes = (
            2 if max(*tokenizer.get_vocab().values(), separator_id) < 2**16 else 4
        )
        self._separator = separator_id.to_bytes(self.id_bytes, "little")
        id_type = f"<u{self.id_bytes}"
        probe = pa.array([_PROBE_TEXT])
        by_text = _TextEncoder(tokenizer, id_type)
        by_word = _CachingWordEncoder(tokenizer, id_type)
        self._encoder = by_word if by_word.ids(probe) == by_text.ids(probe) else by_text

    def encode(self, text: Column) -> Column:
        """Return the text's token ids followed by the separator id; null is treated as empty."""
        # Workers reuse broadcast values across tasks, so each deserialises the tokenizer only once.
        payload = {"pickled": cloudpickle.dumps(self._encoder)}
        broadcast = SparkSession.active().sparkContext.broadcast(payload)
        separator = self._separator

        @arrow_udf("binary")
        def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = cloudpickle.loads(
                    broadcast.value["pickled"]
                )
            for batch in batches:
                texts = batch.fill_null("") if batch.null_count else batch
                for chunk in iter_batch_slices(
                    pc.binary_length(texts).to_numpy(), BYTES_PER_BATCH
                ):
                    ids = broadcast.value["encoder"].ids(texts[chunk])
                    yield pc.binary_join_element_wise(ids, separator, b"")

        return token_ids(make_valid_utf8(text))

    def widen(self, ids: Column) -> Column:
        """Convert the output of ``encode``, or a slice of it, to ``ID_BYTES`` bytes per id."""
        if self.id_bytes == ID_BYTES:
            return ids

        @arrow_udf("binary")
        def widen_ids(sequences: pa.Array) -> pa.Array:
            widened = (
                np.frombuffer(seq.as_py(), "<u2").astype("<u4").tobytes()
                for seq in sequences
            )
            return pa.array(widened, pa.binary(), size=len(sequences))

        return widen_ids(ids)
