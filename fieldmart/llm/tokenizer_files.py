"""Where tokenizer files lie, and how byte-level tokenizers write bytes as characters."""

from __future__ import annotations

import os
from itertools import count

# Byte-level vocabularies write a printable byte as itself and the others from U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_next_free = count(0x100)
SYMBOL_OF_BYTE = {b: b if b in PRINTABLE else next(_next_free) for b in range(256)}
BYTE_OF_SYMBOL = {chr(symbol): byte for byte, symbol in SYMBOL_OF_BYTE.items()}


def default_tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_symbols(text: str) -> str:
    """The UTF-8 bytes of ``text``, each as its vocabulary character."""
    return text.encode("utf-8").decode("latin-1").translate(SYMBOL_OF_BYTE)
