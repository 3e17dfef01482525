"""Fast encoders for byte-level BPE vocabulary files of the tokenizers library."""

from __future__ import annotations

import json
from functools import lru_cache

# How a byte-level vocabulary cuts texts before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_symbols() -> dict[str, int]:
    """The printable characters that stand for bytes: bytes without a visible sign follow from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def encoding(path: str):
    """A tiktoken encoding that gives the same ids as the tokenizers library with the file at ``path``.

    The file must be plain byte-level BPE, whose ids follow the order of merges; any other is refused.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, cut, added = spec["model"], spec["pre_tokenizer"] or {}, spec["added_tokens"]
    vocab = model["vocab"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    plain = (model["type"] == "BPE" and not model.get("ignore_merges") and not model.get("dropout") and not spec["normalizer"]
             and cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut["add_prefix_space"]
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added)
             and all(a < b for a, b in zip(merged, merged[1:])))
    if not plain:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    special = {t["content"]: t["id"] for t in added}
    symbols = _byte_symbols()
    ranks = {bytes(map(symbols.__getitem__, token)): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
