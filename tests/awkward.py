"""Small edge-case datasets. All names, SQL statements and malformed lines are synthetic."""

from datetime import date, datetime, timedelta

from sparkmarts.sources.datasets import TITLE_FIELDS

MAX_UINT64 = 2**64 - 1
MIB = 1024 * 1024

# Falls in the daylight saving time gap in New York, the time zone of the test session.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 15)


def make_line_rows(*files: list[str]) -> list[tuple]:
    """Return the lines of the given files as (file_id, line_no, line) rows, in reverse order."""
    rows = [
        (file_id, line_no, line)
        for file_id, lines in enumerate(files, 1)
        for line_no, line in enumerate(lines, 1)
    ]
    return rows[::-1]


def title(show_id: str | None, **overrides: str | None) -> tuple:
    defaults = {
        "show_id": show_id,
        "type": "Movie",
        "title": "A Title",
        "director": "Dee",
        "cast_list": "Ann, Bo",
        "country": "Xland",
        "date_added": "March 7, 2019",
        "release_year": "2018",
        "rating": "7+",
        "duration": "95 min",
        "listed_in": "Drama, Farce",
        "description": "Something happens.",
    }
    return tuple((defaults | overrides)[name] for name in TITLE_FIELDS)


def make_price_row(
    ticker: str | None,
    trade_date: date | None,
    close: object = 10,
    volume: int | None = 100,
    **overrides: object,
) -> tuple:
    return (
        trade_date,
        overrides.get("open", 9),
        overrides.get("high", 12),
        overrides.get("low", 8),
        close,
        volume,
        ticker,
    )


def make_query_log_row(
    query_id: str,
    event_type: str = "QueryFinish",
    second: int = 0,
    query: str = "SELECT 1",
    **metrics: int,
) -> tuple:
    event_time = datetime(2025, 11, 30, 23, 59) + timedelta(seconds=second)
    return (
        query_id,
        event_time,
        event_type,
        query,
        *(metrics.get(name, 0) for name in ("ms", "memory", "rows", "size")),
    )


def make_ingest_row(
    batch_id: int, feed: str, created_at: datetime, number: int, text: str = "x"
) -> tuple:
    timestamps = [
        datetime(1970, 1, 1),
        datetime(2105, 12, 31, 23, 59, 59, 999000),
        DST_GAP_TIMESTAMP,
        created_at,
        created_at,
    ]
    return (
        batch_id,
        feed,
        created_at,
        number,
        0,
        2**63,
        MAX_UINT64,
        1,
        text,
        "",
        "a\nb",
        "ж🜁",
        " ",
        *timestamps,
        *["0" * 36] * 5,
    )


def make_data_file_row(
    file_id: int, table: str = "t", active: int = 1, size: int = 10, **overrides: object
) -> tuple:
    min_date, max_date = (date(2025, 11, day) for day in overrides.get("days", (1, 1)))
    sizes = size, overrides.get("raw", 2 * size), 1
    return (
        file_id,
        overrides.get("db", "d"),
        table,
        202511,
        active,
        5,
        *sizes,
        min_date,
        max_date,
        overrides.get("into"),
    )


def _make_titles() -> list[tuple]:
    dates = [
        " August 4, 2017 ",
        "mAY 04, 2020",
        "February 29, 2020",
        "February 29, 2019",
        "Aug 4, 2017",
        "",
        None,
    ]
    dates += [
        "March 0, 2019",
        "March 7,2019",
        "March  7, 2019",
        "March 7, 19",
        "March 7, 2019\n",
        "\tMarch 7, 2019",
    ]
    dates += [
        "October 10, 1582",
        "March 7, 0000",
        "December 31, 9999",
        "March 7, 2019 (tbc)",
        "March ٧, 2019",
    ]
    years = [
        " +2019 ",
        "-5",
        "0",
        "0000000000002019",
        "2147483647",
        "2147483648",
        "-2147483648",
        "2019.0",
        "1e3",
    ]
    years += ["\t2019", "2019\n", "٢٠١٩", "+", "", None]
    durations = [
        "1 Season",
        "2 Seasons",
        "1 h 35 min",
        "min",
        "95",
        "MIN 007",
        "99999999999 min",
        "é 5 ß",
        "",
        None,
    ]
    lists = [
        "Xland, Yland,,Xland",
        " , ",
        ",",
        "xland,\tXland,Xland\xa0",
        "Zland ,Yland",
        "🜁, ｚ",
        "",
        None,
    ]
    return [
        TITLE_FIELDS,
        title(None),
        title(""),
        *(title("blank", title=name) for name in (None, "", "  ", "\t")),
        *(
            title(f"d{i}", date_added=text, country=f"Land {i % 5}")
            for i, text in enumerate(dates)
        ),
        *(title(f"y{i}", release_year=text) for i, text in enumerate(years)),
        *(title(f"m{i}", duration=text) for i, text in enumerate(durations)),
        *(
            title(f"l{i % 4}", country=text, cast_list=text, listed_in=text)
            for i, text in enumerate(lists)
        ),
        *(
            title("k", type=title_type, date_added=f"May 1, {year}")
            for title_type in (None, "", "movie")
            for year in (2017, 2020)
        ),
        *(
            title("credit", director=name)
            for name in ("A, B", "A", " A", " ", None)
            for _ in range(5)
        ),
        *(title(show_id, country="Tieland") for show_id in ("s2", "s10")),
        title("s10", country="Tieland", type=None, rating=None),
        *[title("short", duration="1 min", country="Fifty")] * 50,
        *[title("short", duration="89 min", country="Fortynine")] * 49,
        title("short", duration="14 MIN"),
        *(title("edge", duration=f"{minutes} min") for minutes in (0, 90, 299, 300)),
    ]


def _make_title_lines() -> list[tuple]:
    header = ",".join(TITLE_FIELDS)
    file1 = [
        header,
        's2,Movie,First version,,,Xland,"May 1, 2021",2020',
        "",
        "s900,Movie,New,,,,,2020",
        "s901",
        ",",
    ]
    file1 += [
        r'q1,,"say ""hi"", \"bye\", \\ \x",,,,,2021',
        r"q2,Movie,back\slash,,,,,2021",
        'q3,"","""",""',
    ]
    file1 += [
        'bad1,Movie,"unclosed',
        'bad2,Movie,str"ay',
        'bad3,Movie,"a"b',
        'bad4,Movie, "a"',
        r'bad5,Movie,"a\"',
    ]
    file2 = [
        header,
        "s2,TV Show,Second version",
        "s2,Movie, ",
        " s3 , Movie , Padded ",
        header,
        " ",
    ]
    file2 += [
        "wide,1,2,3,4,5,6,7,8,9,10,11,12,13",
        'wide2,1,2,3,4,5,6,7,8,9,10,11,12,"13',
        'u,Movie,"a\\\u2028b\x85"',
    ]
    file2 += ['long,Movie,"' + r'ab,""\"' * 5000 + '"', "\ufeffmark,Movie,Marked"]
    file2 += ["s49,Movie,One more,,,Fortynine,,1999"] * 2
    return make_line_rows(file1, file2)


def _make_prices() -> list[tuple]:
    start = date(2024, 3, 20)
    daily_rows = [
        make_price_row("AAA", start + timedelta(days=i), 10 + i % 7, 100 + i % 3)
        for i in range(45)
    ]
    return [
        *daily_rows,
        *daily_rows[:2],
        make_price_row("AAA", start, "99.9999", 102, open=11),
        *(
            make_price_row("", start + timedelta(days=100 * i), close)
            for i, close in enumerate((0, 5, -1, 4, 8))
        ),
        *(make_price_row("EDGE", start, close) for close in ("10.1", "30.1")),
        *(
            make_price_row("ZERO", start + timedelta(days=days), close)
            for days, close in enumerate(("0.1", "0.2", "-0.3"))
        ),
        make_price_row("ZERO", date(2024, 7, 1), 1),
        *(
            make_price_row(ticker, start, volume=2**40)
            for ticker in ("aaa", " AAA", None)
            for _ in range(20)
        ),
        make_price_row(
            "HUGE",
            start,
            "99999999999999.9999",
            high="99999999999999.9999",
            low="-99999999999999.9999",
        ),
        make_price_row("IDLE", date(2020, 1, 1), volume=0),
        make_price_row("ODD", None),
        make_price_row("ODD", start, None, None, high=1, low=2),
        make_price_row("ODD", date(2024, 12, 31), open=None, low=0),
    ]


def _make_price_lines() -> list[tuple]:
    header = "date,open,high,low,close,volume,Name"
    file1 = [
        header,
        "2024-03-20,1,2,0.5,1.5,900,AAA",
        "2025-01-02,1,2,1,2,500,AAA",
        "2025-01-03,1,2,1,3,500,AAA",
        "",
    ]
    file1 += [
        " 2025-01-02 , 1.2345 ,1.23456,-0,.5, 007 , bbb ",
        "2025-01-02,n/a,NaN,1e3,+1,-5,NIL",
        "2025-01-02,1,2",
    ]
    file1 += [
        "2025-02-30,1,1,1,1,1,X",
        "2025-1-02,1,1,1,1,1,X",
        "2025-01-02,1,1,1,1,1, ",
        "2025-01-02,1,5,1,1,1,1,X",
    ]
    file2 = [
        header,
        "2024-03-20,1,2,0.5,1.5,1000,AAA",
        "2024-03-20,,,,,10,AAA",
        "2025-01-06,1,2,1,,,AAA",
        header,
    ]
    file2 += [
        f'2025-04-01,{"9" * 14}.9999,{"9" * 15},1.,\t1,{"9" * 18},"Q"',
        f"2025-04-01,1,1,1,1,{'1' * 19},bbb",
    ]
    file2 += ["0000-01-01,1,1,1,1,1,X", "1500-01-01,1,1,1,1,1,OLD"]
    return make_line_rows(file1, file2)


def _make_persons() -> list[tuple]:
    loaded_at = datetime(2025, 11, 1)
    birth_years = (1970, 1984, 1985, 1994, 1995, 2005, 2006, 2007, 2008, 2025, 2026)
    birth_dates = (
        date(1999, 12, 31),
        date(2000, 1, 1),
        date(2000, 1, 31),
        date(2000, 2, 1),
    )
    return [
        *(
            (year, "80", date(year, 12, 31), gender, 1, loaded_at)
            for year in birth_years
            for gender in (0, 1, 2)
        ),
        *(
            (7, region, day, 1, 2, loaded_at)
            for region in ("20", "25", "020", " 80", "", "80")
            for day in birth_dates
        ),
        (8, "43", date(2000, 1, 5), 9, 0, DST_GAP_TIMESTAMP),
        *[(MAX_UINT64, "59", date(2000, 1, 5), 0, 0, loaded_at)] * 3,
        (MAX_UINT64, "21", date(2000, 1, 5), 0, 1, loaded_at + timedelta(seconds=1)),
    ]


def _make_metrics() -> list[tuple]:
    month_end = datetime(2025, 11, 30, 23, 59, 59)
    return [
        *[(0, "same", month_end, "A")] * 7,
        (1, "same", month_end, "A"),
        *[(65535, "late", datetime(2025, 12, 1), "a")] * 2,
        *(
            (value, f"id{value}", datetime(1970, 1, 1), " ")
            for value in (5, 15, 25, 333, 334, 999, 1000)
        ),
        (2**31 - 1, "", DST_GAP_TIMESTAMP, ""),
    ]


def _copies() -> list[tuple]:
    noon = datetime(2025, 11, 3, 12)
    return [
        *[(1, 1, noon, "replica-a")] * 3,
        (1, 1, noon, "replica-b"),
        (2, 5, noon, "replica-a"),
        (2, 6, noon, "replica-b"),
        *(
            (3, 1, DST_GAP_TIMESTAMP, host)
            for host in ("replica-b", "Replica-A", "", "a/b=c")
        ),
        (1, 1, datetime(2025, 12, 14), "replica-a"),
    ]


def _make_ingest_rows() -> list[tuple]:
    created_at = datetime(2025, 11, 30, 23, 59, 59, 999000)
    return [
        *(
            make_ingest_row(batch_id, "small", created_at, MAX_UINT64)
            for batch_id in (1, 1, 2)
        ),
        *(
            make_ingest_row(3, "big", created_at + timedelta(milliseconds=1), 5, text)
            for text in ("é", "e\u0301", "É", "é ")
        ),
        make_ingest_row(4, "Small", DST_GAP_TIMESTAMP, 0),
        make_ingest_row(5, "big", created_at, MAX_UINT64),
    ]


def _log() -> list[tuple]:
    id_template = "bench_{}_20251103_101500_{}"
    statements = [
        "SELECT 'a 1', 'it''s', t1.2, 3x, 4_, é5 FROM t WHERE x IN (1, 2,\n  3,4)",
        "'open 8",
    ]
    statements += [
        " \tSELECT\r\n7 ",
        "?, ?, 9",
        "\fSELECT\v1",
        "",
        "IN (" + ", ".join(["1"] * 20000) + ")",
    ]
    sizes = (
        0,
        999,
        1000,
        1005,
        1015,
        1023,
        1024,
        1152,
        1408,
        999_999,
        MIB - 1,
        10**15,
        2**60,
        2**61,
    )
    return [
        *(
            make_query_log_row("bench_q1_1", ms=ms, memory=1152, rows=1005, size=ms)
            for ms in (1, 0, 0, 0, 0, 0)
        ),
        *(
            make_query_log_row(near_miss_id)
            for near_miss_id in ("bench-q1-3", "bench_q10_1", "Bench_q1_1", "bench_q2")
        ),
        make_query_log_row("bench_q2_1", "QueryStart"),
        *(
            make_query_log_row(
                id_template.format(layout, "q1_1"), rows=row_count, size=row_count
            )
            for layout, row_count in (("base", 8), ("opt", 2))
        ),
        *(
            make_query_log_row(id_template.format(layout, "q2_12"))
            for layout in ("base", "codec", "other")
        ),
        *(
            make_query_log_row(id_template.format("opt", suffix))
            for suffix in ("q1_", "q3_1", "q1_1\n")
        ),
        make_query_log_row("bench_opt_20251104_101500_q1_1", rows=3),
        *(
            make_query_log_row("shape", second=30, query=statement, ms=2)
            for statement in statements
        ),
        *(
            make_query_log_row(
                f"size{i % 3}", second=90, ms=i, memory=n, rows=n, size=n
            )
            for i, n in enumerate(sizes)
        ),
        *(
            make_query_log_row("reused", event_type, second)
            for second, event_type in enumerate(
                ("QueryStart", "QueryFinish", "QueryStart")
            )
        ),
        *(
            make_query_log_row("balanced", event_type)
            for event_type in (
                "ExceptionWhileProcessing",
                "QueryStart",
                "ExceptionBeforeStart",
            )
        ),
        make_query_log_row("ignored", "queryfinish"),
        ("gap", DST_GAP_TIMESTAMP, "QueryStart", "", 0, 0, 0, 0),
    ]


def _files() -> list[tuple]:
    day_ranges = ((1, 3), (3, 5), (3, 5), (6, 6), (9, 7))
    broken_links = ((1, 1), (2, 3), (3, 2), (4, 2), (5, 6), (6, 999))
    return [
        *(
            make_data_file_row(file_id, "chain", active=0, into=file_id + 1)
            for file_id in range(100, 140)
        ),
        make_data_file_row(140, "chain"),
        *(
            make_data_file_row(file_id, "loops", active=0, into=target_id)
            for file_id, target_id in broken_links
        ),
        make_data_file_row(7, "loops", active=2),
        make_data_file_row(8, "loops", active=0, into=7),
        *(
            make_data_file_row(10 + i, "ranges", size=0, days=days)
            for i, days in enumerate(day_ranges)
        ),
        *(
            make_data_file_row(20 + i, "sized", size=size)
            for i, size in enumerate((128 * MIB, 128 * MIB - 1, 1))
        ),
        *(
            make_data_file_row(30 + i, "full", size=size)
            for i, size in enumerate((128 * MIB - 1, 2))
        ),
        make_data_file_row(40, "t", size=800, raw=900),
        make_data_file_row(41, "t_opt", size=799),
        make_data_file_row(42, "t_opt_codec", size=1152),
        make_data_file_row(43, "t_opt", db="other"),
        make_data_file_row(44, "ranges_codec"),
        make_data_file_row(45, "loops_opt"),
    ]


DATASETS = {
    "corpus_lines": make_line_rows(
        ["\ufefffirst in a file", "\ufefflater", "\ufeff\ufefftwice", "\ufeff"] * 2,
        [
            "a  A a.",
            "",
            "a\ta\fb",
            "x\vy x\xa0y",
            ' "quoted" back\\slash ',
            "Innsmouth Innsmouth. innsmouth",
        ],
        [
            "Innsmouth  Innsmouth",
            "é e\u0301",
            "a  A a.",
            "🜁 ｚ",
            " \t ",
            "\x00 \x85",
            "w" * 70_000,
            "many " * 5000,
        ],
    ),
    "titles_staging": _make_titles(),
    "title_csv_lines": _make_title_lines(),
    "stock_prices": _make_prices(),
    "price_csv_lines": _make_price_lines(),
    "persons": _make_persons(),
    "metric_samples": _make_metrics(),
    "contract_copies": _copies(),
    "ingest_rows": _make_ingest_rows(),
    "query_log": _log(),
    "table_files": _files(),
}
