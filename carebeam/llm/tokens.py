"""Token ids of whole texts, for the vocabulary files of three libraries.

Byte-level BPE vocabularies run on tiktoken, built from the tokenizers file's
own vocabulary: the ids are the same, several times faster.  Other .json files
run on tokenizers, .model files on sentencepiece.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

#: The byte-level split: contractions, letters, numbers, other signs, white space.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in the given folder, or else in the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_values() -> dict[str, int]:
    """Byte-level vocabularies write visible bytes as themselves and the others as code points from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _is_byte_level(spec: dict) -> bool:
    """Whether merges and ids are in one order and nothing but the byte-level split touches a text."""
    pre, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if not (spec.get("normalizer") is None and pre.get("type") == "ByteLevel" and pre.get("use_regex", True)
            and not pre.get("add_prefix_space") and model.get("type") == "BPE" and not model.get("dropout")
            and not model.get("ignore_merges") and len(model["vocab"]) >= 256
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens") or [])):
        return False
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    return all(a < b for a, b in zip(merged, merged[1:]))


class TextEncoder:
    """Ids of a text without begin, end or padding; special strings in a text count as their tokens."""

    def __init__(self, path: str):
        self.fast = None
        if path.endswith(".model"):
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.slow = lambda text: model.encode(text, num_threads=1)
            return
        from tokenizers import Tokenizer
        library = Tokenizer.from_file(path)
        library.no_truncation()
        library.no_padding()
        self.slow = lambda text: library.encode(text, add_special_tokens=False).ids
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if _is_byte_level(spec):
            import tiktoken
            value = _byte_values()
            ranks = {bytes(map(value.__getitem__, word)): i for word, i in spec["model"]["vocab"].items()}
            self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
            self.ranks = {word: i for word, i in ranks.items() if i not in self.special.values()}
            self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=self.ranks,
                                          special_tokens=self.special)

    def ids(self, text: str) -> np.ndarray:
        if self.fast is not None:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # its pattern engine gives up on very long runs of white space
                pass
        return np.array(self.slow(text), dtype=np.uint32)


@lru_cache(maxsize=4)
def worker_encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker, kept over its tasks."""
    return TextEncoder(path)
