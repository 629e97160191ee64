"""Output script → addresses, by the standard mainnet rules.

A per-row helper used inside the Arrow-batched decode tasks. Spark has no
RIPEMD-160, Base58 or Bech32 function, so this part runs in Python; results
for short scripts are memoised per worker because a few hot addresses repeat very often.

The Bech32 checksum and regrouping of bits (``_polymod``, ``_hrp_expand``,
``_convert_bits``, ``segwit_address``) follow the sample code published with
BIP-173, Copyright (c) 2017 Pieter Wuille, MIT License.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

# Base58 alphabet (Bitcoin): digits and letters without 0, O, I and l.
BASE58_ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
# Bech32 data-character set, BIP-173.
BECH32_CHARSET = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
# BCH checksum generator coefficients, BIP-173.
BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)
# Final XOR constant of the checksum: 1 for Bech32 (BIP-173), 0x2bc830a3 for Bech32m (BIP-350).
BECH32_CONST = 1
BECH32M_CONST = 0x2BC830A3
# Mainnet version bytes and human-readable part.
P2PKH_VERSION = 0x00
P2SH_VERSION = 0x05
SEGWIT_HRP = "bc"

# Opcodes used by the standard templates.
OP_0 = 0x00
OP_1 = 0x51
OP_16 = 0x60
OP_RETURN = 0x6A
OP_DUP = 0x76
OP_EQUAL = 0x87
OP_EQUALVERIFY = 0x88
OP_HASH160 = 0xA9
OP_CHECKSIG = 0xAC
OP_CHECKMULTISIG = 0xAE

# Bytes of the longest script that pays one address. Longer ones, up to megabytes of carried data, seldom repeat and would fill the memory.
LONGEST_REMEMBERED = 67


def hash160(data: bytes) -> bytes:
    return hashlib.new("ripemd160", hashlib.sha256(data).digest()).digest()


def base58check(version: int, payload: bytes) -> str:
    raw = bytes([version]) + payload
    raw += hashlib.sha256(hashlib.sha256(raw).digest()).digest()[:4]
    number = int.from_bytes(raw, "big")
    digits = []
    while number:
        number, rem = divmod(number, 58)
        digits.append(BASE58_ALPHABET[rem])
    leading = len(raw) - len(raw.lstrip(b"\x00"))
    return "1" * leading + "".join(reversed(digits))


def _polymod(values) -> int:
    chk = 1
    for value in values:
        top = chk >> 25
        chk = (chk & 0x1FFFFFF) << 5 ^ value
        for i, gen in enumerate(BECH32_GENERATOR):
            if (top >> i) & 1:
                chk ^= gen
    return chk


def _hrp_expand(hrp: str) -> list[int]:
    return [ord(c) >> 5 for c in hrp] + [0] + [ord(c) & 31 for c in hrp]


def _convert_bits(data: bytes, from_bits: int, to_bits: int) -> list[int]:
    acc = 0
    bits = 0
    out = []
    maxv = (1 << to_bits) - 1
    for value in data:
        acc = (acc << from_bits) | value
        bits += from_bits
        while bits >= to_bits:
            bits -= to_bits
            out.append((acc >> bits) & maxv)
    if bits:
        out.append((acc << (to_bits - bits)) & maxv)
    return out


def segwit_address(version: int, program: bytes, hrp: str = SEGWIT_HRP) -> str:
    """Bech32 for witness version 0, Bech32m for version 1 and later."""
    data = [version] + _convert_bits(program, 8, 5)
    const = BECH32_CONST if version == 0 else BECH32M_CONST
    polymod = _polymod(_hrp_expand(hrp) + data + [0] * 6) ^ const
    checksum = [(polymod >> 5 * (5 - i)) & 31 for i in range(6)]
    return hrp + "1" + "".join(BECH32_CHARSET[d] for d in data + checksum)


def _multisig_keys(script: bytes):
    """Keys of ``OP_m <keys> OP_n OP_CHECKMULTISIG`` with n keys, or None."""
    if len(script) < 3 or script[-1] != OP_CHECKMULTISIG:
        return None
    m_op, n_op = script[0], script[-2]
    if not (OP_1 <= m_op <= OP_16 and OP_1 <= n_op <= OP_16):
        return None
    m, n = m_op - OP_1 + 1, n_op - OP_1 + 1
    if m > n:
        return None
    keys = []
    pos = 1
    end = len(script) - 2
    while pos < end:
        push = script[pos]
        if push not in (33, 65) or pos + 1 + push > end:
            return None
        keys.append(script[pos + 1:pos + 1 + push])
        pos += 1 + push
    if len(keys) != n:
        return None
    return keys


def classify_script(script: bytes) -> tuple[str, list[str]]:
    """Return ``(kind, addresses)`` for an output script."""
    return _remembered(script) if len(script) <= LONGEST_REMEMBERED else _classified(script)


def _classified(script: bytes) -> tuple[str, list[str]]:
    size = len(script)
    if size == 25 and script[:3] == b"\x76\xa9\x14" and script[23:] == b"\x88\xac":
        return "p2pkh", [base58check(P2PKH_VERSION, script[3:23])]
    if size == 23 and script[:2] == b"\xa9\x14" and script[22] == OP_EQUAL:
        return "p2sh", [base58check(P2SH_VERSION, script[2:22])]
    if (size == 35 and script[0] == 33 or size == 67 and script[0] == 65) and script[-1] == OP_CHECKSIG:
        return "p2pk", [base58check(P2PKH_VERSION, hash160(script[1:-1]))]
    if size == 22 and script[:2] == b"\x00\x14":
        return "p2wpkh", [segwit_address(0, script[2:])]
    if size == 34 and script[:2] == b"\x00\x20":
        return "p2wsh", [segwit_address(0, script[2:])]
    if size == 34 and script[:2] == b"\x51\x20":
        return "p2tr", [segwit_address(1, script[2:])]
    keys = _multisig_keys(script)
    if keys is not None:
        return "multisig", [base58check(P2PKH_VERSION, hash160(k)) for k in keys]
    if size and script[0] == OP_RETURN:
        return "nulldata", []
    return "nonstandard", []


_remembered = lru_cache(maxsize=1 << 16)(_classified)
