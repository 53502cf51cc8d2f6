"""Small edge-case tables. All data is synthetic, including the corrupted lines and messages."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal

from tablewright.jobs.flights.inputs import CARRIERS, FLIGHT_LINES, FLIGHTS
from tablewright.jobs.offers.catalog import PARTSUPP
from tablewright.jobs.orders.inputs import ORDER_DETAILS
from tablewright.jobs.posts.inputs import POST_FEED, POSTS
from tablewright.jobs.records.loads import INT_TRIPLES, KEYED_RECORDS
from tablewright.jobs.shipping.imports import ORDER_CSV, SHIPPING_COLUMNS

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

INTEGER_TEXTS = [
    *(
        "0",
        "-0",
        "007",
        "-007",
        "0" * 30 + "5",
        str(INT_MAX),
        str(INT_MIN),
        f"-000{-INT_MIN}",
    ),
    *(str(INT_MAX + 1), str(INT_MIN - 1), "9" * 40),
    *(
        "",
        "-",
        "--1",
        "+5",
        " 905",
        "905 ",
        "412.0",
        "1e3",
        "5L",
        "NA",
        "na",
        "NA ",
        "１２",
        "٣",
    ),
]
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "NA",
        "null",
        "\\N",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "#note",
    ),
    *(
        "two\nlines",
        "ends\n",
        "\n",
        "cr\rlf\r\n",
        "\t",
        "ñö 🙂",
        "\ufeffmarked",
        "\u2028",
        "x" * 40_000,
    ),
]


def make_flight(**overrides) -> dict:
    date = {"yeari": 2015, "monthi": 12, "dayofmonth": 20, "dayofweek": 7}
    times = {"deptime": 905, "crsdeptime": 900, "arrtime": 1100, "crsarrtime": 1050}
    aircraft = {"uniquecarrier": "Z7", "flightnum": 1, "tailnum": "T1"}
    durations = {
        "actualelapsedtime": 115,
        "crselapsedtime": 110,
        "airtime": 95,
        "arrdelay": 10,
        "depdelay": 5,
    }
    route = {
        "origin": "AAA",
        "dest": "BBB",
        "distance": 500,
        "taxiin": 5,
        "taxiout": 15,
    }
    status = {"cancelled": 0, "cancellationcode": "", "diverted": 0}
    delay_causes = dict.fromkeys(
        [
            "carrierdelay",
            "weatherdelay",
            "nasdelay",
            "securitydelay",
            "lateaircraftdelay",
        ]
    )
    return (
        date | times | aircraft | durations | route | status | delay_causes | overrides
    )


def make_flight_line(**overrides) -> str:
    return ",".join(
        "NA" if value is None else str(value)
        for value in make_flight(**overrides).values()
    )


def _make_archived_lines(files: dict[str, list[str]]) -> list[dict]:
    lines = [(name, line) for name, content in files.items() for line in content]
    return [
        {"line_id": 10 * index, "file_name": name, "line": line}
        for index, (name, line) in enumerate(lines)
    ]


def _make_flights() -> list[dict]:
    codes = [
        None,
        "",
        "z7",
        "Z7 ",
        " Z7",
        "Z7" + " " * 30,
        "SIXSIX",
        "SEVEN77",
        "é🙂",
        "NA",
        'a,"b',
        "x" * 21,
    ]
    tail_numbers = [
        None,
        "",
        "NA",
        "na",
        "T1 ",
        "🙂" * 20,
        "t" * 21,
        "t" * 19 + "   ",
        "t" * 20 + " ",
    ]
    return [
        *[make_flight()] * 3,
        make_flight(arrdelay=99),
        dict.fromkeys(make_flight())
        | {"yeari": 2015, "monthi": 3, "dayofmonth": 1, "dayofweek": 7},
        *(
            make_flight(uniquecarrier=code, flightnum=2, carrierdelay=INT_MAX)
            for code in codes * 2
        ),
        *(
            make_flight(tailnum=tail, flightnum=3, diverted=flag)
            for tail in tail_numbers
            for flag in (0, 1, 1, None)
        ),
        *(
            make_flight(arrdelay=delay, monthi=2)
            for delay in (None, -19, 9, 14, 15, INT_MIN, INT_MAX, INT_MAX)
        ),
        *(
            make_flight(crsdeptime=time, arrdelay=20, depdelay=time)
            for time in (None, -1, 0, 59, 60, 2359, 2400, 2401)
        ),
        *(
            make_flight(crsdeptime=time, dayofmonth=21, arrdelay=None, depdelay=None)
            for time in (600, 700)
        ),
        *(
            make_flight(yeari=year, monthi=month, dayofmonth=day)
            for year, month, day in [
                (2015, 2, 29),
                (2016, 2, 29),
                (1899, 1, 1),
                (2100, 12, 31),
                (2015, -1, INT_MIN),
            ]
        ),
        *(make_flight(origin=text, dest=text, monthi=13) for text in EDGE_CASE_TEXTS),
        *(
            make_flight(
                origin=f"C{stop}",
                dest=f"C{stop + 1}",
                monthi=1 + stop % 12,
                taxiout=stop,
            )
            for stop in range(14)
        ),
        *(
            make_flight(dest=dest, arrdelay=-5)
            for dest in ("\uffff", "🙂", "Z", "a", "C0")
        ),
        make_flight(origin="BBB", dest="AAA"),
        make_flight(origin="C14", dest="AAA", cancelled=1),
        make_flight(origin="C14", dest="BBB", cancelled=None),
    ]


def _make_flight_lines() -> list[dict]:
    return _make_archived_lines(
        {
            "clean.txt": [
                make_flight_line(),
                make_flight_line(),
                make_flight_line(arrdelay=-19),
                make_flight_line(flightnum=None),
            ],
            "Clean.txt": [
                make_flight_line(yeari=2016, monthi=1),
                make_flight_line(uniquecarrier="Z7  ", crsdeptime=None),
            ],
            "numbers/ü 100%.txt": [
                make_flight_line(arrdelay=text, flightnum=7) for text in INTEGER_TEXTS
            ],
            "_hidden": [
                make_flight_line(lateaircraftdelay=text, tailnum=None, flightnum=3)
                for text in INTEGER_TEXTS
            ],
            "007": [
                make_flight_line(monthi="NA", deptime="x"),
                make_flight_line(yeari="x", monthi="NA"),
                make_flight_line(dest='"'),
            ],
            "": [
                "",
                ",".join(make_flight()),
                "2015,12",
                make_flight_line() + ",",
                "," * 28,
                "," * 300,
                make_flight_line() + "\u2028",
            ],
            "nulls.txt": [
                make_flight_line(crsdeptime=None, depdelay=None, arrdelay=20),
                make_flight_line(tailnum=""),
            ],
        }
    )


def _make_orders() -> list[dict]:
    noon = datetime(2016, 4, 13, 12)
    max_price = Decimal("9" * 20 + "." + "9" * 18)
    min_price = Decimal("1e-18")

    def make_event(
        order_id,
        parent_id=None,
        root_id="F",
        system="OTHER",
        day="20160413",
        quantity=1,
        **overrides,
    ) -> dict:
        return {
            "sys_order_id": order_id,
            "sys_parent_order_id": parent_id,
            "glb_root_order_id": root_id,
            "src_sys": system,
            "trd_date": day,
            "total_executed_qty": None if quantity is None else Decimal(quantity),
            "event_rcv_ts": noon,
        } | overrides

    def make_quote(side, limit, bid, ask, quantity) -> dict:
        fields = {
            "limit_price": limit,
            "bid_price": bid,
            "ask_price": ask,
            "order_qty": quantity,
        }
        return make_event(
            "quoted",
            side=side,
            **{name: Decimal(v) for name, v in fields.items() if v is not None},
        )

    def make_fill(order_id, quantity, price, **overrides) -> dict:
        fields = {
            "sys_order_stat_cd": "FILLED",
            "ticker_symbol": "TIC",
            "avg_price": price and Decimal(price),
        }
        return make_event(order_id, quantity=quantity, **fields | overrides)

    rows = [
        {},
        make_event(
            "top", system="CRIO", event_rcv_ts=noon + timedelta(days=9), event_ts=noon
        ),
        *(
            make_event(f"deep{n}", f"deep{n - 1}" if n else "top", quantity=n)
            for n in range(70)
        ),
        *(make_event(f"leaf{n}", "top", system=None, quantity=None) for n in range(12)),
        *(
            make_event(
                f"loop{n}", f"loop{(n + 1) % 5}", "LOOP", quantity="99999999999999.9999"
            )
            for n in range(5)
        ),
        *(
            make_event(
                f"tail{n}", f"tail{n - 1}" if n else "loop3", "LOOP", quantity=-n
            )
            for n in range(20)
        ),
        make_event("self", "self", "SELF", "CRIO", event_rcv_ts=None),
        make_event(
            "below self",
            "self",
            "SELF",
            day="UNKNOWN",
            event_rcv_ts=noon + timedelta(days=9),
        ),
        make_event("orphan", "absent", "OLD", "CRIO", "20160412"),
        make_event("orphan's child", "orphan", "OLD"),
        make_event("blank parent", "", "PADDED", "CRIO "),
        make_event("two parents", "top", "LOWER", "crio"),
        make_event("two parents", "deep3", None, "CRIO"),
        make_event(None, "absent", "F", quantity=1000, merged_to_order_id="self"),
        *(
            make_event(f"dated{n}", root_id="DATES", system="CRIO", day=day)
            for n, day in enumerate([None, "", "2016-04-14"])
        ),
        *(
            make_event(
                f"m{n}", root_id=f"M{n * 7 % 19:02}", merged_to_order_id=f"m{n + 1}"
            )
            for n in range(19)
        ),
        make_event("shared", root_id="S1"),
        make_event("shared", root_id="S2"),
        make_event("stray", root_id=None, merged_to_order_id="shared"),
        make_event("joiner", root_id="J", merged_to_order_id="two parents"),
        make_event("versions", sys_order_ver=2, event_ts=noon, sys_order_stat_cd="B"),
        make_event("versions", sys_order_ver=2, event_ts=None, sys_order_stat_cd="Z"),
        make_event(
            "versions",
            sys_order_ver=1,
            event_ts=noon,
            event_rcv_ts=noon + timedelta(days=9),
        ),
        make_event(
            "versions", sys_order_ver=None, event_ts=datetime(2016, 9, 25, 3, 0, 0, 1)
        ),
        make_quote(
            "BUY",
            "100.000000000000000001",
            "100.000000000000000001",
            "100.000000000000000002",
            0,
        ),
        make_quote(
            "SHORT", "0.999999999999999999", "0.999999999999999999", 1, "0.0003"
        ),
        make_quote(
            "SELL", max_price, max_price.copy_negate(), max_price, "99999999999999.9999"
        ),
        make_quote("buy", max_price, max_price, max_price, 1),
        make_quote("BUY", min_price, None, min_price, None),
        *[make_fill("fill", 10, "2.5")] * 2,
        make_fill("big fill", "99999999999999.9999", max_price, ticker_symbol="BIG"),
        make_fill("other fill", 30, "3.5"),
        make_fill("no price", 5, None),
        make_fill("nothing", 0, 1),
        make_fill(None, 5, 1),
        make_event("wordy", comment_txt="🙂" * 2000, solicited_fg="", side="s" * 20),
        make_event(
            "too wordy", comment_txt="line\n" * 400 + " ", sys_parent_order_ver=-(2**15)
        ),
    ]
    rows_with_ids = [
        row | {"single_order_did": index} if index else row
        for index, row in enumerate(rows)
    ]
    return rows_with_ids + rows_with_ids[::9]


def _make_order_csv() -> list[dict]:
    header = ",".join(SHIPPING_COLUMNS)

    def make_line(**overrides) -> str:
        defaults = [
            "3000000001",
            "C1",
            "4",
            "2015-01-02",
            "",
            "1",
            "12.5",
            "Name",
            "1 Way",
            "00123",
            "",
        ]
        return ",".join(
            (dict(zip(SHIPPING_COLUMNS, defaults, strict=True)) | overrides).values()
        )

    notes = [
        '"a,b"',
        '"say ""hi"""',
        '""',
        '""""',
        "back\\",
        '"back\\"',
        " padded ",
        "NA",
        "#",
        "🙂" * 4096,
    ]
    malformed_notes = [
        'stray"quote',
        '"open',
        '"closed"early',
        ' "late"',
        "one,too many",
        "x" * 4097,
    ]
    return _make_archived_lines(
        {
            "a.csv": [
                header,
                make_line(),
                make_line(),
                *(make_line(notes=note) for note in notes),
                make_line(notes='"' * 8194),
            ],
            "b.csv": [
                header,
                "",
                "1,2",
                "," * 10,
                *(make_line(notes=note) for note in malformed_notes),
                header,
            ],
            "c.csv": [
                make_line(freight="-1e3"),
                make_line(order_date="2015-02-29"),
                make_line(ship_via=" 1"),
                make_line(ship_via="-007"),
            ],
            "d.csv": [
                header,
                make_line(employee_id=str(INT_MAX + 1)),
                make_line(order_id=str(2**63 - 1)),
            ],
        }
    )


def _make_posts() -> list[dict]:
    start = datetime(2017, 3, 7, 22)
    base_id = 2**53 + 1

    def make_post(
        id_offset,
        minute=0,
        delay=timedelta(0),
        tags=(),
        lang="en",
        reply_to=None,
        **overrides,
    ) -> dict:
        created_at = start + timedelta(minutes=minute)
        return {
            "id": base_id + id_offset,
            "created_at": created_at,
            "received_at": created_at + delay,
            "text": "hello",
            "author": {"handle": "someone", "name": "Some One", "lang": lang},
            "retweet_count": id_offset,
            "hashtags": [{"text": tag, "pos": 0} for tag in tags],
            "reply_to_id": None if reply_to is None else base_id + reply_to,
        } | overrides

    two_hours = timedelta(hours=2)
    rows = [
        make_post(
            0, tags=["Tag", "tag", "TAG", None, "", " tag", "ÉTÉ", "Гиро", "a,b"]
        ),
        make_post(0, delay=two_hours, tags=["tag", "edge"], retweet_count=INT_MAX),
        make_post(0, delay=two_hours, tags=["tag"], retweet_count=INT_MAX, text="tied"),
        make_post(0, minute=45, tags=["tag"]),
        make_post(
            1,
            delay=two_hours + timedelta(microseconds=1),
            tags=["late"],
            author=None,
            reply_to=0,
        ),
        make_post(
            2,
            minute=30,
            delay=timedelta(hours=30),
            hashtags=None,
            text=None,
            reply_to=2,
        ),
        make_post(
            3,
            minute=120,
            hashtags=[None, {"text": None, "pos": 1}],
            lang=None,
            retweet_count=None,
            reply_to=4,
        ),
        make_post(
            4,
            minute=119.99,
            tags=[""],
            lang="",
            text="a@b_1@@C. @ @é @x\n@X",
            reply_to=-5,
        ),
        make_post(
            5, minute=3000, delay=timedelta(hours=-50), tags=["early"], reply_to=1
        ),
        make_post(
            5,
            minute=1500,
            delay=two_hours,
            tags=["tag"],
            lang="EN",
            retweet_count=None,
            reply_to=-5,
        ),
        *(
            make_post(
                10 + n,
                minute=40 * n,
                tags=[f"t{n % 13}", "tag"],
                lang="fr",
                reply_to=9 + n,
            )
            for n in range(70)
        ),
        make_post(5_000_000, minute=60, tags=["far"], reply_to=79),
        make_post(-base_id - 7, minute=60, retweet_count=-1),
    ]
    return [row | {"delivery_id": index} for index, row in enumerate(rows)]


def _make_post_feed() -> list[dict]:
    valid_post = {
        "id": 2**63 - 1,
        "text": 'a "b"\n🙂\\',
        "user": {"name": "Ñ", "lang": "es"},
        "retweet_count": INT_MAX,
    }
    tags = [
        {"text": "a"},
        None,
        {"text": None},
        {"text": 5},
        "bare",
        {"text": ""},
        {"pos": 1},
        {"text": "B"},
    ]
    documents = [
        valid_post | {"hashtags": tags},
        {
            "place": {"id": 1, "text": "inner"},
            "hashtags": {"text": "a"},
            "id": -(2**63),
        },
        {
            "id": 1,
            "text": 5,
            "user": {"name": {"first": "x"}, "lang": True},
            "retweet_count": "100+",
        },
        {
            "id": 1,
            "text": ["x"],
            "user": "someone",
            "retweet_count": INT_MAX + 1,
            "hashtags": "a",
        },
        {
            "id": 2,
            "user": [{"name": "x"}],
            "retweet_count": 3.0,
            "hashtags": None,
            "TEXT": "upper",
        },
        {"id": 3, "retweet_count": "7", "text": "null", "hashtags": []},
        *({"id": value} for value in (None, "1", 1.0, 1e30, 2**63, True, [1])),
        {"delete": {"id": 1}},
        {"ID": 1},
        [{"id": 1}],
        5,
        None,
    ]
    malformed = [
        '{"id":1',
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1}]',
        "{'id':1}",
        '{"id":01}',
    ]
    payloads = [
        *map(json.dumps, documents),
        ' {"id" : 4}\n',
        None,
        "",
        "plain text",
        *malformed,
    ]
    return [
        {"msg_id": n, "received_at": datetime(2017, 3, 6), "payload": text}
        for n, text in enumerate(payloads)
    ]


def _make_offers() -> list[dict]:
    offers = [
        (2, 9, 5, "1.00"),
        (2, 9, 5, "1.00"),
        (2, 3, 1, "1.00"),
        (2, 3, 1, "7.00"),
        (2, 1, 0, "0.01"),
    ]
    offers += [
        (2, 4, None, "0.01"),
        (2, 5, 8, None),
        (3, 1, -1, "2.00"),
        (2**40, 1, INT_MAX, "9999999999999.99"),
    ]
    return [
        {
            "ps_partkey": part,
            "ps_suppkey": supplier,
            "ps_availqty": stock,
            "ps_supplycost": cost and Decimal(cost),
        }
        for part, supplier, stock, cost in offers
    ]


def _make_keyed_records() -> list[dict]:
    return [
        {},
        *({"col1": 1, "val": text} for text in [*INTEGER_TEXTS, "5\n"] * 2),
        *(
            {"col1": key, "other2": text}
            for text in EDGE_CASE_TEXTS
            for key in (None, INT_MIN)
        ),
        *(
            {"col1": INT_MAX, "val": "1", "other1": text}
            for text in ("🙂" * 20, "x" * 21, "x" * 20 + " ", "")
        ),
    ]


EDGE_CASE_ROWS = {
    FLIGHTS: _make_flights(),
    FLIGHT_LINES: _make_flight_lines(),
    CARRIERS: [
        {"uniquecarrier": "Z7", "carrier_name": 'Zed, "the" Air'},
        {"uniquecarrier": "Z7 ", "carrier_name": "Never matched"},
        {"uniquecarrier": "SIXSIX"},
    ],
    ORDER_DETAILS: _make_orders(),
    ORDER_CSV: _make_order_csv(),
    POSTS: _make_posts(),
    POST_FEED: _make_post_feed(),
    PARTSUPP: _make_offers(),
    INT_TRIPLES: [
        {},
        *[{"col1": 1, "col2": INT_MAX, "col3": 1}] * 750,
        {"col1": INT_MIN},
        {"col1": -3, "col2": -3},
    ],
    KEYED_RECORDS: _make_keyed_records(),
}
