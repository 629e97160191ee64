import struct

import pytest

from blockledger.functions.script import classify_script

# The public genesis block, 285 bytes.
GENESIS = bytes.fromhex(
    "01000000" + "00" * 32
    + "3ba3edfd7a7b12b27ac72c3e67768f617fc81bc3888a51323a9fb8aa4b1e5e4a"
    + "29ab5f49ffff001d1dac2b7c"
    + "01"
    + "0100000001" + "00" * 32 + "ffffffff"
    + "4d04ffff001d0104455468652054696d65732030332f4a616e2f32303039204368616e63656c6c6f72"
    + "206f6e206272696e6b206f66207365636f6e64206261696c6f757420666f722062616e6b73"
    + "ffffffff0100f2052a0100000043"
    + "4104678afdb0fe5548271967f1a67130b7105cd6a828e03909a67962e0ea1f61deb6"
    + "49f6bc3f4cef38c4f35504e51ec112de5c384df7ba0b8d578a4c702b6bf11d5fac"
    + "00000000")


@pytest.mark.parametrize("script,kind,addresses", [
    ("76a91462e907b15cbf27d5425399ebf6f0fb50ebb88f1888ac", "p2pkh", ["1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa"]),
    ("a91462e907b15cbf27d5425399ebf6f0fb50ebb88f1887", "p2sh", ["3Ai1JZ8pdJb2ksieUV8FsxSNVJCpoPi8W6"]),
    ("0014751e76e8199196d454941c45d1b3a323f1433bd6", "p2wpkh", ["bc1qw508d6qejxtdg4y5r3zarvary0c5xw7kv8f3t4"]),
    ("00201863143c14c5166804bd19203356da136c985678cd4d27a1b8c6329604903262", "p2wsh",
     ["bc1qrp33g0q5c5txsp9arysrx4k6zdkfs4nce4xj0gdcccefvpysxf3qccfmv3"]),
    ("512079be667ef9dcbbac55a06295ce870b07029bfcdb2dce28d959f2815b16f81798", "p2tr",
     ["bc1p0xlxvlhemja6c4dqv22uapctqupfhlxm9h8z3k2e72q4k9hcz7vqzk5jj0"]),
    ("6a0100", "nulldata", []),
    ("", "nonstandard", []),
    ("51", "nonstandard", []),
])
def test_script_vectors(script, kind, addresses):
    assert classify_script(bytes.fromhex(script)) == (kind, addresses)


def test_bare_multisig_gives_one_address_per_key_in_order():
    key = bytes.fromhex("04678afdb0fe5548271967f1a67130b7105cd6a828e03909a67962e0ea1f61deb6"
                        "49f6bc3f4cef38c4f35504e51ec112de5c384df7ba0b8d578a4c702b6bf11d5f")
    short = bytes([0x02]) + bytes(range(32))
    script = bytes([0x51, 65]) + key + bytes([33]) + short + bytes([65]) + key + bytes([0x53, 0xAE])
    kind, addresses = classify_script(script)
    assert kind == "multisig"
    assert len(addresses) == 3
    assert addresses[0] == addresses[2] == "1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa"
    assert addresses[1] != addresses[0]
    # m > n, or a key count that disagrees with OP_n, is not standard.
    assert classify_script(bytes([0x53, 33]) + short + bytes([0x51, 0xAE]))[0] == "nonstandard"
    assert classify_script(bytes([0x51, 33]) + short + bytes([0x52, 0xAE]))[0] == "nonstandard"


def _witness_tx() -> tuple[bytes, bytes]:
    """A made-up one-input, one-output segwit transaction and its witness-free form."""
    version = struct.pack("<i", 2)
    body = (b"\x01" + bytes(range(32)) + struct.pack("<I", 7) + b"\x00" + b"\xfe\xff\xff\xff"
            + b"\x01" + struct.pack("<q", 1234) + b"\x16" + bytes.fromhex("0014751e76e8199196d454941c45d1b3a323f1433bd6"))
    witness = b"\x02" + b"\x03abc" + b"\x01\x00"
    locktime = struct.pack("<I", 0)
    full = version + b"\x00\x01" + body + witness + locktime
    return full, version + body + locktime


def _record(block: bytes) -> bytes:
    return bytes.fromhex("f9beb4d9") + struct.pack("<I", len(block)) + block


def test_hash_expressions_match_python(spark):
    from blockledger.functions import hashes
    from pyspark.sql import functions as F

    row = spark.createDataFrame([(GENESIS[:80], bytes.fromhex("01c3a9ff80"))], "h BINARY, b BINARY").select(
        hashes.header_hash(F.col("h")).alias("hash"), hashes.display_order(F.col("b")).alias("rev"),
        hashes.hex_text(F.col("b")).alias("hex")).first()
    assert bytes(row.hash).hex() == "000000000019d6689c085ae165831e934ff763ae46a2a6c172b3f1b60a8ce26f"
    assert bytes(row.rev).hex() == "80ffa9c301"
    assert row.hex == "01C3A9FF80"


def test_find_output_and_key_lookups(spark, small_dir):
    from blockledger.operators import lookup
    from blockledger.sources import tables

    outputs = tables.read_outputs(spark, small_dir)
    some = outputs.orderBy("tx_hash", "index").first()
    found = lookup.find_output(outputs, bytes(some.tx_hash), some["index"]).collect()
    assert len(found) == 1 and found[0].value == some.value
    assert lookup.find_output(outputs, bytes(32), 0).count() == 0
    keys = outputs.select("tx_hash").limit(3)
    rows = lookup.rows_with_keys(outputs, "tx_hash", keys, broadcast=True)
    assert rows.columns == outputs.columns
    assert rows.count() == outputs.join(keys.distinct(), "tx_hash", "left_semi").count()
