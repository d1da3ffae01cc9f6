"""Token ids of BPE vocabularies that mark word ends and drop white space."""

from __future__ import annotations

import functools
import json
import re
import unicodedata

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

from gridrev.llm.byte_bpe import byte_alphabet

# Stands for the end of a word in the bytes that are merged.
WORD_END = "\0"


class WordBpe:
    """A byte-level BPE vocabulary with word ends, merged for whole texts at a time."""

    def __init__(self, content: bytes) -> None:
        spec = json.loads(content)
        model, suffix = spec["model"], spec["model"].get("end_of_word_suffix")
        split, *rest = (spec.get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
        steps = [s["type"] for s in (spec.get("normalizer") or {}).get("normalizers", [])]
        byte_level = steps == ["NFC", "Replace", "Lowercase"] and len(rest) == 1 and rest[0]["type"] == "ByteLevel" and not rest[0]["use_regex"]
        if not suffix or spec.get("post_processor") or split.get("type") != "Split" or not split["invert"] or not byte_level:
            raise ValueError("a lower-case byte-level BPE vocabulary with word ends and a pattern for words is needed")
        self.library = Tokenizer.from_str(content.decode("utf-8"))
        pattern = split["pattern"]["Regex"]
        self.words = regex.compile(pattern).findall
        # The same for ASCII texts, where the standard library is faster.
        self.ascii_words = re.compile(pattern.replace(r"\p{L}", "a-zA-Z").replace(r"\p{N}", "0-9"), re.ASCII).findall
        self.unusual = regex.compile("|".join(map(regex.escape, [WORD_END, *(t["content"] for t in spec["added_tokens"])]))).search
        alphabet, added = byte_alphabet(), {t["content"] for t in spec["added_tokens"]}
        ranks = {}
        for token, rank in model["vocab"].items():
            if token not in added:
                word = token.removesuffix(suffix)
                ranks.setdefault(bytes(map(alphabet.__getitem__, word)) + (WORD_END.encode() if word != token else b""), rank)
        self.encoding = tiktoken.Encoding("word-bpe", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if self.unusual(text):  # added tokens, and texts that hold the word end's character
            ids = self.library.encode(text, add_special_tokens=False).ids
        else:
            # Sigma has a form of its own at word ends, which the vocabulary does not use.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            words = self.ascii_words(text) if text.isascii() else self.words(text)
            ids = self.encoding.encode_ordinary(WORD_END.join([*words, ""]))
        return np.array(ids, dtype="<u4").tobytes()


@functools.lru_cache(maxsize=2)
def load_word_bpe(content: bytes) -> WordBpe:
    """The vocabulary, built once per Python process."""
    return WordBpe(content)
