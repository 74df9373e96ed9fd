"""Token ids of many texts from a `tokenizers` definition, encoding each distinct word only once where that is safe."""

import json
import re
import struct
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_WORDS = 250_000

# The visible characters of Latin-1. Byte-level vocabularies spell these bytes as themselves and the others, in
# order, as the characters from U+0100 on.
_PRINTABLE_CHARS = "".join(
    char for char in map(chr, range(33, 256)) if char.isprintable()
)
_BYTE_TO_CODEPOINT = dict(
    zip((byte for byte in range(256) if chr(byte) not in _PRINTABLE_CHARS), count(256))
)

# A text whose ids change if spacing matters to a tokenizer, or if it does more to these characters than lower them.
_PROBE_TEXT = f" One two,\tTHREE's\n\n44\x0b5\x0c\rsix  (seven) {_PRINTABLE_CHARS} {' '.join(map(''.join, pairwise(_PRINTABLE_CHARS)))} "


class TextEncoder:
    """Encodes texts without adding special tokens. It lives as long as a task.

    A tokenizer that marks word ends and drops white space gives a text the ids of its words in turn, so these are
    remembered. New words of Latin-1 need no normalising but lower case; they are split by the tokenizer's own
    pattern and go straight to its model. Any tokenizer for which this fails on a probe gets whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}

        settings = json.loads(definition)
        steps = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        patterns = [
            step["pattern"]["Regex"]
            for step in steps
            if "Regex" in step.get("pattern", {})
        ]
        reserved = [re.escape(token["content"]) for token in settings["added_tokens"]]
        self._split = regex.compile("|".join(patterns)).findall
        self._is_unusual = re.compile(
            "|".join([f"[^{re.escape(_PRINTABLE_CHARS)}]", *reserved])
        ).search
        may_suit = bool(patterns and settings["model"].get("end_of_word_suffix"))
        self.by_word = may_suit and self._word_by_word(pa.array([_PROBE_TEXT])) == [
            self._whole(_PROBE_TEXT)
        ]

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        """The ids of each text, packed as `ID_TYPE`."""
        return (
            self._word_by_word(texts)
            if self.by_word
            else list(map(self._whole, texts.to_pylist()))
        )

    def _word_by_word(self, texts: pa.StringArray) -> list[bytes]:
        if len(self._known) > MAX_REMEMBERED_WORDS:
            # The words met first are mostly the frequent ones.
            self._known = dict(islice(self._known.items(), MAX_REMEMBERED_WORDS // 2))
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        recall = self._known.get
        ids = pa.array(
            [
                recall(word) or self._learn(word)
                for word in words.dictionary.to_numpy(False)
            ],
            pa.binary(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(split.offsets, ids.take(words.indices)), b""
        ).to_pylist()

    def _learn(self, word: str) -> bytes:
        if self._is_unusual(word):
            ids = self._whole(word)
        elif (parts := self._split(word.lower())) != [word]:
            ids = b"".join(
                [self._known.get(part) or self._learn(part) for part in parts]
            )
        else:
            spelt = (
                word
                if word.isascii()
                else word.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
            )
            ids = _pack_ids([token.id for token in self._model.tokenize(spelt)])
        self._known[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
