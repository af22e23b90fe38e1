"""Generate random edge-case extracts in which only the keys are guaranteed to be valid. All data is synthetic.

All other columns often contain nulls, ties, orphaned references or boundary values. Foreign keys are
skewed: a single hot key accounts for a third of the values in each.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random
from statistics import mode

from nightload import codes
from nightload.sources.schemas import DEDUP_KEYS, SCHEMAS, STACKED_SOURCES

_ROWS_PER_TABLE = {
    "party": 60,
    "cust": 60,
    "cust_acct": 30,
    "addr": 400,
    "prod": 300,
    "cust_ord_item": 300,
}
_ROWS_PER_SOURCE = {
    "cust_detail": 60,
    "prod_detail": 250,
    "ord_head": 60,
    "char_val": 500,
}
_HISTORY_ROW_COUNT = 500

_TIMESTAMPS = [
    datetime(2022, 1, 1),
    datetime(2022, 12, 31, 23, 59, 59, 999999),
    datetime(2023, 1, 1),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 12, 31),
    datetime(2024, 1, 5),
    datetime(2024, 6, 1),
    datetime(2024, 7, 1),
    datetime(2024, 7, 1, 0, 0, 0, 1),
    datetime(2025, 1, 1),
    datetime(2025, 1, 20),
]
_EXTREME_TIMESTAMPS = [
    datetime(1500, 2, 28),
    datetime(1969, 12, 31, 12),
    datetime(9999, 12, 30),
]
_PRICES = [
    Decimal(text)
    for text in (
        "0",
        "0.0001",
        "-5.5",
        "19.99",
        "99999999999999.9999",
        "-9999999999999.9998",
    )
]
_TEXTS = [
    "",
    " ",
    '""',
    ' "" ',
    "Acme",
    "acme ",
    "\tacme",
    "É",
    "é",
    "é",
    "￮",
    "😀",
    "1",
    " -2 ",
    "+03",
]
_TEXTS += ["1.0", "1\n", "2147483648", "٣", "it's\\"]
_FLAGS = [1, 1, 1, 1, 0, 0, 2]
_SMALL_CODES = [1, 2, 3] * 16 + [4]

_CODES_BY_COLUMN = {
    "prod_ofr_id": [*range(1, 13), 1381, 77],
    "acct_tp_id": [codes.BILLING_ACCOUNT] * 4 + [223],
    "addr_tp_id": [1, 1, 1, 2],
    "data_tp_id": [20, 20, 20, 10],
    "bsn_inter_spec_id": [2, 5150] * 9 + [5230, 7],
    "ntf_topic_id": [*codes.NOTIFICATION_TOPICS.values(), 5],
    "lang": ["en", "fr", "EN"],
    "prod.st_id": [*range(10600, 10609), 10602, 10603, 10606, 10606, 10607]
    + [10606] * 6,
    "apl_user.st_id": [173, 174, 178, 179],
    "refer_invit_hstr.st_id": [codes.INVITATION_ACCEPTED, 1],
    "cust_ord_char_val.char_id": [420, 526, 10016, 700],
    "cust_ord_item_char_val.char_id": [527, 591, 63, 710],
}

# Foreign key columns, grouped by the table or source they reference.
_FOREIGN_KEYS_BY_TABLE = {
    "party": "party_id",
    "cust": "cust_id new_cust_id src_cust_id trgt_cust_id",
    "cust_acct": "cust_acct_id bill_acct_id cust_bill_acct_id",
    "prod": "prod_id prnt_prod_id trans_prod_id prod_id1 prod_id2 row_id",
    "cust_ord_item": "cust_ord_item_id",
    "cust_ord": "cust_ord_id",
    "bsn_inter": "bsn_inter_id",
    "srvc": "srvc_id",
    "rsrc": "rsrc_id",
}
_REFERENCED_TABLE_BY_COLUMN = {
    column: table
    for table, columns in _FOREIGN_KEYS_BY_TABLE.items()
    for column in columns.split()
}
_SPARSE_COLUMNS = {
    "prnt_prod_id",
    "trans_prod_id",
    "new_cust_id",
    "edate",
    "email",
    "calc_prod_ofr_prc_val",
}


def _build_keys_by_table() -> dict[str, list[int]]:
    keys = {table: list(range(count)) for table, count in _ROWS_PER_TABLE.items()}
    for extract, count in _ROWS_PER_SOURCE.items():
        for index, source in enumerate(STACKED_SOURCES[extract]):
            keys[source] = list(
                range(
                    1000 * index,
                    1000 * index + count * (3 if source == "prod_prc" else 1),
                )
            )
    keys |= {source: [1, 2, 3] for source in STACKED_SOURCES["ref_data"]}
    keys |= {source: list(range(20)) for source in ("prod_ofr_lang", "syst_cmmnc_pref")}
    return keys | {
        "prod_ofr": [*range(1, 13), 1381],
        "gnl_st": [1, 2, 3, 10603, 10606],
        "gnl_char": [420],
        "bsn_inter_spec": [2, 5150, 7],
    }


_KEYS_BY_TABLE = _build_keys_by_table()


def _generate_value(
    random: Random, seed: int, source: str, column: str, data_type: str, char_id: object
):
    if random.random() < (
        0.45 if column in _SPARSE_COLUMNS else 0.03 if data_type == "bigint" else 0.12
    ):
        return None
    if options := _CODES_BY_COLUMN.get(f"{source}.{column}") or _CODES_BY_COLUMN.get(
        column
    ):
        return random.choice(options)
    if column in _REFERENCED_TABLE_BY_COLUMN:
        keys = _KEYS_BY_TABLE[_REFERENCED_TABLE_BY_COLUMN[column]]
        # Use a separate hot key per source and attribute to avoid a row explosion when they are joined.
        hot_key = (
            Random(f"{seed} {source} {column} {char_id}").choice(keys)
            if column != "cust_id"
            else keys[seed % 7]
        )
        return hot_key if random.random() < 1 / 3 else random.choice([*keys, -1, 2**62])
    if data_type == "timestamp_ntz":
        random_day = _TIMESTAMPS[0] + timedelta(days=random.randrange(1100))
        return random.choice([*_TIMESTAMPS, *_EXTREME_TIMESTAMPS, *[random_day] * 12])
    return random.choice(
        {"bigint": _SMALL_CODES, "int": _FLAGS, "string": _TEXTS}.get(
            data_type, _PRICES
        )
    )


def generate_edge_case_extracts(seed: int) -> dict[str, list[dict]]:
    """Return generated rows keyed by extract or stacked source name."""
    random = Random(seed)

    def generate_row(extract: str, source: str, columns: list[str]) -> dict:
        values = {"etl_date": random.choice(_TIMESTAMPS[4:8] * 2 + _TIMESTAMPS)}
        for column in columns:
            data_type = SCHEMAS[extract][column].dataType.simpleString()
            values.setdefault(
                column,
                _generate_value(
                    random, seed, source, column, data_type, values.get("char_id")
                ),
            )
        return values

    def generate_states(extract: str, key: int) -> list[dict]:
        columns = SCHEMAS[extract].names
        etl_dates = random.sample(_TIMESTAMPS, random.randint(1, 3))
        if key == 0:
            etl_dates += [
                datetime(2024, 6, 2) + timedelta(hours=5 * step)
                for step in range(1, _ROWS_PER_TABLE[extract])
            ]
        states = []
        state = generate_row(extract, extract, columns)
        for etl_date in sorted(set(etl_dates)):
            changes = generate_row(
                extract, extract, random.sample(columns, random.choice([0, 1, 5]))
            )
            state = state | changes | {columns[0]: key, "etl_date": etl_date}
            states += [state] * random.choice([1, 1, 1, 2])
        return states

    tables = {}
    for extract in _ROWS_PER_TABLE:
        columns = SCHEMAS[extract].names
        if extract in DEDUP_KEYS:
            tables[extract] = [
                state
                for key in _KEYS_BY_TABLE[extract]
                for state in generate_states(extract, key)
            ]
        else:
            tables[extract] = [
                generate_row(extract, extract, columns) | {columns[0]: key}
                for key in _KEYS_BY_TABLE[extract]
            ]
    for extract, sources in STACKED_SOURCES.items():
        for source, columns in sources.items():
            tables[source] = [
                generate_row(extract, source, columns) | {"rec_id": key}
                for key in _KEYS_BY_TABLE[source]
            ]
    history_columns = SCHEMAS["dwd_hstr_customer"].names
    tables["dwd_hstr_customer"] = [
        generate_row("dwd_hstr_customer", "history", history_columns)
        for _ in range(_HISTORY_ROW_COUNT)
    ]
    tables["cust_detail"] = [
        {"rec_id": -5, "src_table": "../Cust_Acq ", "cust_id": 1},
        {"rec_id": -6, "src_table": ""},
    ]
    for inject_cases in (
        _inject_catalog_cases,
        _inject_product_cases,
        _inject_sales_cases,
        _inject_history_cases,
    ):
        inject_cases(tables, random)
    for rows in tables.values():
        random.shuffle(rows)
    return tables


def _get_most_frequent_value(rows: list[dict], column: str) -> int:
    return mode(row[column] for row in rows if row[column] is not None)


def _inject_catalog_cases(tables: dict[str, list[dict]], random: Random) -> None:
    """Set catalog values that trigger the business rules.

    Random data alone would rarely produce these cases or those injected by the next three functions.
    """
    for type_row, category in zip(tables["gnl_tp"], [codes.BROADBAND, "MOBILE"]):
        type_row.update(ent_code_name=codes.ACCOUNT_SUBTYPES, shrt_code=category)
    for offer in tables["prod_ofr"]:
        offer["is_quote_tmplt"] = [0, 1, None, 1, 0, 0, 1, 2][offer["rec_id"] % 8]
    for spec_mapping in random.sample(tables["prod_spec_srvc_spec"], 2):
        spec_mapping.update(prod_spec_id=1, is_actv=1)


def _inject_product_cases(tables: dict[str, list[dict]], random: Random) -> None:
    products = tables["prod"]
    hot_account_id = _get_most_frequent_value(products, "bill_acct_id")
    for product in products:
        if (
            product["bill_acct_id"] == hot_account_id
            and product["trans_prod_id"] is None
        ):
            product["trans_prod_id"] = random.choice(_KEYS_BY_TABLE["prod"])
    for foreign_key in ("prnt_prod_id", "trans_prod_id"):
        for cycle_length in (1, 2, 5):
            cycle = random.sample(products, cycle_length)
            for product, next_product in zip(cycle, cycle[1:] + cycle[:1]):
                product[foreign_key] = next_product["prod_id"]
    products[_get_most_frequent_value(tables["prod_rel"], "prod_id2")].update(
        prod_ofr_id=4, st_id=10606, prnt_prod_id=None
    )


def _inject_sales_cases(tables: dict[str, list[dict]], random: Random) -> None:
    items = list(
        {item["cust_ord_item_id"]: item for item in tables["cust_ord_item"]}.values()
    )
    for header_source in ("cust_ord", "bsn_inter"):
        (hot_header,) = (
            row
            for row in tables[header_source]
            if row["rec_id"] == _get_most_frequent_value(items, f"{header_source}_id")
        )
        hot_header.update(dict.fromkeys(STACKED_SOURCES["ord_head"][header_source], 2))
    parent_ids = {
        product["prod_id"]: product["prnt_prod_id"] for product in tables["prod"]
    }
    for msisdn_change, item in zip(
        tables["msisdn_change_hstr"], random.sample(items, 70) * 2 + items[:1] * 50
    ):
        product_id = random.choice([item["prod_id"], parent_ids.get(item["prod_id"])])
        msisdn_change.update(bill_acct_id=item["cust_bill_acct_id"], prod_id=product_id)


def _inject_history_cases(tables: dict[str, list[dict]], random: Random) -> None:
    parties_by_id = {party["party_id"]: party for party in tables["party"]}
    history = tables["dwd_hstr_customer"]
    for version in history:
        version["cust_id"] = version["cust_id"] or 0
        version["is_current_record"] = random.choice([0, 0, 0, 1, 2])
        version["sys_effective_from_date"] = (
            version["sys_effective_from_date"] or _TIMESTAMPS[0]
        )
        customer = tables["cust"][version["cust_id"] % _ROWS_PER_TABLE["cust"]]
        if (party := parties_by_id.get(customer["party_id"])) and random.random() < 0.6:
            version.update(
                {
                    column: party[column]
                    for column in ("frst_name", "lst_name", "email", "mobile_phone")
                }
            )
            version.update(
                party_id=party["party_id"],
                cdate_party=party["cdate"],
                udate_party=party["udate"],
            )
            version.update(
                st_id_cust=customer["st_id"], cust_tp_id=customer["cust_tp_id"]
            )
    history += history[:20]
