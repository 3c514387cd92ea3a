"""SHA-256 digests that one task begins and another continues.

``hashlib`` has no way to save a digest that is half done; OpenSSL, which Python's ``hashlib`` uses, keeps it in a plain
block of memory that can be copied.
"""

from __future__ import annotations

import ctypes
import ctypes.util
from functools import cache
from importlib.util import find_spec

STATE_BYTES = 112  # of OpenSSL's SHA256_CTX


@cache
def _openssl() -> ctypes.CDLL | None:
    """The OpenSSL library that Python uses or, where that can't be reached, the system's; None if there is neither."""
    own = find_spec("_hashlib")
    places = [own.origin if own and own.has_location else None, ctypes.util.find_library("crypto")]
    for place in filter(None, places):
        library = ctypes.CDLL(place)
        if hasattr(library, "SHA256_Update"):
            return library
    return None


def can_continue() -> bool:
    """Whether digests can be handed on here."""
    return _openssl() is not None


def begin() -> bytes:
    state = ctypes.create_string_buffer(STATE_BYTES)
    _openssl().SHA256_Init(state)
    return state.raw


def add(state: bytes, data: bytes) -> bytes:
    """The state after ``data``."""
    after = ctypes.create_string_buffer(state, STATE_BYTES)
    _openssl().SHA256_Update(after, data, ctypes.c_size_t(len(data)))
    return after.raw


def finish(state: bytes) -> bytes:
    digest = ctypes.create_string_buffer(32)
    _openssl().SHA256_Final(digest, ctypes.create_string_buffer(state, STATE_BYTES))
    return digest.raw
