"""CRC-32C (Castagnoli) over many byte strings at once, and TFRecord masking.

No CRC-32C library is assumed.  A per-byte Python loop would be slow, so
the table-driven update runs once per four bytes across a whole batch of
records with NumPy: records are sorted by length and end together, so at each
step those that have begun form a prefix of the batch.
"""

from __future__ import annotations

import numpy as np

POLY_REFLECTED = 0x82F63B78  # Castagnoli polynomial, bit-reflected
MASK_DELTA = 0xA282EAD8  # added after rotating, as the TFRecord format prescribes


def _make_table() -> np.ndarray:
    table = np.zeros(256, dtype=np.uint32)
    for i in range(256):
        c = i
        for _ in range(8):
            c = (c >> 1) ^ POLY_REFLECTED if c & 1 else c >> 1
        table[i] = c
    return table


def _after(register: np.ndarray, bits: int, table: np.ndarray) -> np.ndarray:
    """The register after as many bits as index ``table``."""
    return table[register & np.uint32(len(table) - 1)] ^ (register >> np.uint32(bits))


_BYTE = _make_table()
#: By the last two of four bytes, and by the first two.
_LATE = _after(_after(np.arange(1 << 16, dtype=np.uint32), 8, _BYTE), 8, _BYTE)
_EARLY = _after(_LATE, 16, _LATE)


def crc32c_many(buffers: list[bytes]) -> np.ndarray:
    """CRC-32C of every buffer, as a uint32 array in input order."""
    n = len(buffers)
    out = np.zeros(n, dtype=np.uint32)
    if n == 0:
        return out
    lens = np.fromiter((len(b) for b in buffers), dtype=np.int64, count=n)
    order = np.argsort(-lens, kind="stable")
    width = -(-int(lens.max()) // 4) * 4
    starts = width - lens[order]
    mat = np.zeros((n, width), dtype=np.uint8)
    for row, idx in enumerate(order):
        mat[row, starts[row] :] = np.frombuffer(buffers[idx], dtype=np.uint8)
        # The register starts with 32 ones, which is the same as inverting the first four bytes.
        mat[row, starts[row] : starts[row] + 4] ^= 0xFF
    words = np.ascontiguousarray(mat.view("<u4").T)
    crc = np.zeros(n, dtype=np.uint32)
    for j, m in enumerate(np.searchsorted(starts, np.arange(4, width + 4, 4))):
        c = crc[:m] ^ words[j, :m]
        crc[:m] = _EARLY[c & np.uint32(0xFFFF)] ^ _LATE[c >> np.uint32(16)]
    # Of a shorter buffer's register, some ones are left.
    left = np.uint32(0xFFFFFFFF) >> (8 * np.minimum(lens[order], 3)).astype(np.uint32)
    out[order] = crc ^ np.where(lens[order] < 4, left, np.uint32(0)) ^ np.uint32(0xFFFFFFFF)
    return out


def crc32c(data: bytes) -> int:
    return int(crc32c_many([data])[0])


def mask(crc: np.ndarray) -> np.ndarray:
    """TFRecord checksum mask: rotate right by 15 bits and add a constant."""
    c = crc.astype(np.uint64)
    rotated = ((c >> np.uint64(15)) | (c << np.uint64(17))) & np.uint64(0xFFFFFFFF)
    return ((rotated + np.uint64(MASK_DELTA)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
