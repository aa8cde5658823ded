"""Resolve the file paths of public tokenizers."""

from __future__ import annotations

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_file(name: str) -> Path:
    """Return the path of a file in ``$TOKENIZER_DIR``. Executors receive its contents by broadcast."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], name)
