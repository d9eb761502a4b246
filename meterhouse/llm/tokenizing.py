"""Running a tokenizer of the ``tokenizers`` library in tasks."""

import os
from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterhouse.llm.support.arrays import binary_array, sizes_to_bounds, concat_binary
from meterhouse.llm.support.tasks import BoundedCache, iter_chunk_slices
from meterhouse.llm.support.words import Words, byte_class

ID_TYPE = np.dtype("<u4")
# The tokenizer keeps some hundred bytes per token, so it gets little text at a time.
CALL_BYTES = 64 << 10
LETTERS = byte_class(rb"[a-z]")
SIGNS = byte_class(rb"[!-/:-@\[-`{-~]")
PROBE_TEXT = "One two,  THREE's\n\tfour... five_6 seven-eight! "


def make_text_encoder(
    tokenizer_file: str, by_word: bool = False
) -> Callable[[pa.Array], pa.Array]:
    """Return the function with which a task turns texts into ids, adding no special tokens.

    ``by_word`` tokenizes each distinct word once per task, which gives the same ids several times
    faster. It is for tokenizers that lower-case, drop white space and end a token before a sign.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = partial(_encode, tokenizer)
    if not by_word:
        return encode
    encode_by_word = partial(_encode_by_word, tokenizer, BoundedCache(encode))
    probe = pa.array([PROBE_TEXT])
    if encode_by_word(probe) != encode(probe):
        raise ValueError(
            f"{tokenizer_file} minds case or white space, so it cannot work by word"
        )
    return encode_by_word


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    # A task has one core, and each thread of the library's pool would keep memory of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoded = [pa.array([], pa.binary())]
    for chunk in iter_chunk_slices(texts, CALL_BYTES):
        results = tokenizer.encode_batch_fast(
            texts[chunk].to_pylist(), add_special_tokens=False
        )
        ids = [result.ids for result in results]
        flat = np.fromiter(chain.from_iterable(ids), ID_TYPE)
        encoded.append(binary_array(flat, sizes_to_bounds([len(one) for one in ids])))
    return pa.concat_arrays(encoded)


def _encode_by_word(
    tokenizer: Tokenizer, encode_words: BoundedCache, texts: pa.Array
) -> pa.Array:
    lowered = pc.ascii_lower(texts)
    words = Words.of(lowered).cut_between(LETTERS, SIGNS)
    encoded = concat_binary(encode_words(words.strings()), words.bounds)
    # Added tokens are found before all else, in their own case and across signs.
    for added in tokenizer.get_added_tokens_decoder().values():
        has_it = pc.match_substring(lowered, added.content.encode().lower())
        if has_it.true_count:
            whole = _encode(tokenizer, texts.filter(has_it))
            encoded = pc.replace_with_mask(encoded, has_it, whole)
    return encoded
