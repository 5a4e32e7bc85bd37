"""Primary key choice, hashed ids and scope isolation."""

from __future__ import annotations

from netledger.operators import identity

SCHEMA = ("tenant_ref string, zone_ref string, observation_id string, names array<string>, "
          "addresses array<struct<ip:string, mac:string>>")


def _keyed(spark, rows):
    return {r.observation_id: r for r in identity.with_asset_ids(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_precedence_and_smallest_value_as_text(spark):
    rows = [
        ("t", "z", "o-mac", ["h"], [("192.0.2.9", None), ("192.0.2.10", " AA:BB:CC:DD:EE:FF ")]),
        ("t", "z", "o-ip", ["h"], [("192.0.2.9", None), ("192.0.2.10", None)]),
        ("t", "z", "o-host", [" Web-01 ", "api"], []),
        ("t", "z", "o-none", ["", "  "], [("", None)]),
    ]
    k = _keyed(spark, rows)
    assert (k["o-mac"].key_class, k["o-mac"].key_value) == ("mac_address", "aa:bb:cc:dd:ee:ff")
    assert (k["o-ip"].key_class, k["o-ip"].key_value) == ("ip_address", "192.0.2.10")
    assert (k["o-host"].key_class, k["o-host"].key_value) == ("hostname", "api")
    assert k["o-none"].asset_id is None


def test_same_key_in_two_scopes_gives_two_assets(spark):
    mac = [("192.0.2.1", "aa:bb:cc:dd:ee:ff")]
    k = _keyed(spark, [("t1", "z", "a", [], mac), ("t2", "z", "b", [], mac), ("t1", "z2", "c", [], mac),
                       ("t1", "z", "d", ["other"], mac)])
    assert len({k["a"].asset_id, k["b"].asset_id, k["c"].asset_id}) == 3
    assert k["a"].asset_id == k["d"].asset_id
    check = identity.scope_isolation_check(identity.with_asset_ids(spark.createDataFrame(
        [("t1", "z", "a", [], mac), ("t2", "z", "b", [], mac)], SCHEMA))).collect()
    assert [(r.scopes, r.asset_ids) for r in check] == [(2, 2)]
