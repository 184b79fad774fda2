"""Token ids of a word-level BPE tokenizer file, fast for plain Latin text.

The tokenizers library is exact for every text but slow. For texts of printable
Latin-1 characters, normalisation is lower-casing, so splitting with the file's
own pattern and merging by rank gives the same ids about ten times faster. All
other texts go through the library.
"""

from __future__ import annotations

import json
import re
import unicodedata

import numpy as np

PLAIN = re.compile(r"[\t\n\r -~¡-¬®-ÿ–—‘-„…€]*")
END = "</w>"

#: Letters and numbers among the plain characters, for classes of a pattern.
LATIN = {kind: "".join(c for c in map(chr, range(256)) if unicodedata.category(c)[0] == kind) for kind in "LN"}


def _byte_alphabet() -> dict[str, int]:
    """Printable stand-in of each byte in byte-level vocabularies, to the byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class WordTokenizer:
    """Encoder for a tokenizer file given as its JSON text."""

    def __init__(self, source: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_str(source)
        spec = json.loads(source)
        model = spec["model"]
        self.names = [t["content"] for t in spec["added_tokens"]]
        self.fast = None
        if model.get("end_of_word_suffix") != END:
            return
        byte = _byte_alphabet()

        def raw(token: str) -> bytes:
            body = token.removesuffix(END)
            return bytes(byte[c] for c in body) + b" " * (body != token)

        vocabulary = {k: i for k, i in model["vocab"].items() if k not in self.names}
        merged = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        order = [bytes([b]) for b in range(256)]
        order += [raw(k) for k in vocabulary if len(k) == 1 + len(END) and k.endswith(END)]
        order += [raw(a + b) for a, b in merged]
        ranks = {token: k for k, token in enumerate(dict.fromkeys(order))}
        self.ids = np.zeros(len(ranks), np.uint32)
        for token, i in vocabulary.items():
            self.ids[ranks[raw(token)]] = i
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        for kind in "LN":
            split = split.replace(rf"\p{{{kind}}}", LATIN[kind])
        self.split = re.compile(split)
        self.fast = tiktoken.Encoding("words", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Ids without special tokens added."""
        if self.fast is None or not PLAIN.fullmatch(text) or any(n in text for n in self.names):
            return np.asarray(self.full.encode(text, add_special_tokens=False).ids, np.uint32)
        parts = self.split.findall(text.lower())
        return self.ids[self.fast.encode_ordinary(" ".join(parts) + " ")] if parts else np.empty(0, np.uint32)
