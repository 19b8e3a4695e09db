from landfall.operators.codelists import (
    build_airline_lookup,
    build_code_lookup,
    extract_code_lists,
    normalize_code_keys,
    slice_code_list,
)

# Each line shape of a code list, with the key and label it must give.
SHAPES = [
    ("\t4 = 'Rail'", "4", "Rail"),
    ('   7 = "Transit"', "7", "Transit"),
    ("   801 =  'NORTHLAND '", "801", "NORTHLAND"),
    ("    12 =  'SOUTHLAND'", "12", "SOUTHLAND"),
    ("\t'QA'='UPLAND'", "QA", "UPLAND"),
    ("   'QQA'\t=\t'BAY, QA   '", "QQA", "BAY, QA"),
    ("   'QQB'\t=\t'KING''S BAY'", "QQB", "KING'S BAY"),
    ("   '007'\t=\t'PIER'", "007", "PIER"),
    ("   'QC'\t\t=\t'COVE'", "QC", "COVE"),
    ("   'QD '\t=\t'DOCK'", "QD ", "DOCK"),
    ("\t8 = 'Other' ;", "8", "Other"),
    ("   5 = Crew", "5", "Crew"),
    ("   6 = 'Windows' \r", "6", "Windows"),
]


def _lines(spark, list_name, lines):
    return spark.createDataFrame(
        [(list_name, i + 1, line) for i, line in enumerate(lines)], "list_name string, line_no long, line string"
    )


def test_every_line_shape_parses(spark):
    lines = _lines(spark, "address", [s for s, _, _ in SHAPES] + ["", "   ", "not an entry"])
    got = {tuple(r) for r in build_code_lookup(lines, "address").collect()}
    assert got == {(k, v) for _, k, v in SHAPES}


def test_repeated_key_keeps_the_later_line(spark):
    lines = _lines(spark, "location", ["   5 = 'FIRST'", "   6 = 'OTHER'", "   5 = 'SECOND'"])
    got = dict(tuple(r) for r in build_code_lookup(lines, "location").collect())
    assert got == {5: "SECOND", 6: "OTHER"}


def test_integer_lists_cast_keys_and_ports_lose_apostrophes(spark):
    modes = build_code_lookup(_lines(spark, "mode", ["\t1 = 'Air'", "\t9 = 'Not reported'"]), "mode")
    assert modes.schema["mode_id"].dataType.simpleString() == "int"
    ports = build_code_lookup(_lines(spark, "port", ["   'QB'\t=\t'KING''S BAY, QA'"]), "port").collect()
    assert [tuple(r) for r in ports] == [("QB", "KINGS BAY, QA")]


def _sliced_in_python(rows):
    """Brute-force version of the fixed-position rule, with Python slicing."""
    slices = {"mode": (0, 1, 5, -1), "location": (0, 3, 8, -1), "port": (1, 4, 9, -1),
              "address": (1, 3, 6, -1), "visa": (0, 1, 5, -1)}
    out = {}
    for name, _, line in sorted(rows, key=lambda r: r[1]):
        k0, k1, v0, v1 = slices[name]
        text = line.strip()
        key = text[k0:k1]
        if name in ("mode", "location", "visa"):
            try:
                key = str(int(key))
            except ValueError:
                continue
        if key:
            out[(name, key)] = text[v0:v1].strip()
    return out


def test_fixed_slices_cut_short_keys_like_the_line_scripts(spark):
    rows = [
        ("location", 1, "   582 =  'NORTHLAND '"),
        ("location", 2, "   12 =  'SOUTHLAND'"),
        ("location", 3, "   7 =  'SHORT'"),
        ("location", 4, "   582 =  'LATER'"),
        ("mode", 1, "\t1 = 'Air'"),
        ("port", 1, "   'QQA'\t=\t'BAY, QA   '"),
        ("port", 2, ""),
        ("port", 3, "   'QD '\t=\t'DOCK'"),
        ("address", 1, "\t'QA'='UPLAND'"),
        ("visa", 1, '   1 = "Business"'),
        ("visa", 2, "   x = 'bad key'"),
    ]
    lines = spark.createDataFrame(rows, "list_name string, line_no long, line string")
    got = {(r.list_name, r.key): r.label for r in slice_code_list(lines).collect()}
    assert got == _sliced_in_python(rows)
    assert got[("location", "12")] == "OUTHLAND"


def test_dictionary_blocks_are_cut_out(spark):
    text = [
        "/* label formats */",
        "proc format ;",
        "  value ctryfmt",
        "   5 = 'TORXA '",
        "   7 = 'BRI' ;",
        "   9 = 'OUTSIDE'",
        "  value $portfmt",
        "   'AB'\t=\t'PORT, XX' ;",
        "/* I94VISA - visa codes:",
        "   1 = Business",
        "   2 = Pleasure",
        "*/",
        "   3 = 'after the comment'",
        "run ;",
    ]
    df = spark.createDataFrame([(i + 1, line + "\r") for i, line in enumerate(text)], "line_no long, line string")
    got = [tuple(r) for r in extract_code_lists(df).orderBy("line_no").collect()]
    assert got == [
        ("ctryfmt", 4, "5", "TORXA"),
        ("ctryfmt", 5, "7", "BRI"),
        ("portfmt", 8, "AB", "PORT, XX"),
        ("I94VISA", 10, "1", "Business"),
        ("I94VISA", 11, "2", "Pleasure"),
    ]


def test_airline_lines_keep_commas_zeros_and_replace_placeholders(spark):
    # Invented airline rows shaped like the airline CSV.
    lines = [
        "airline_name,iata_designator,digit_code,icao_designator,country_or_territory",
        "Sample Air,QD,058,PJM,Landia",
        "Comma Air,81,355,NIQ,Zelland, Republic of Other",
        "Star Air,GY*,None,YJV,Kaesk",
        "Empty Code Air,5F,,UOA,Miist",
        "-,Q9X,,JCP,Quoka",
        "\\N,\\N,,,",
        "Dash Air,-,102,BTD,Anlo",
        "",
    ]
    df = spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no long, line string")
    got = [tuple(r) for r in build_airline_lookup(df).collect()]
    assert sorted(got, key=str) == sorted(
        [
            ("Sample Air", "QD", "058", "PJM", "Landia"),
            ("Comma Air", "81", "355", "NIQ", "Zelland, Republic of Other"),
            ("Star Air", "GY*", "None", "YJV", "Kaesk"),
            ("Empty Code Air", "5F", None, "UOA", "Miist"),
            ("unknown", "Q9X", None, "JCP", "Quoka"),
            ("unknown", "unknown", None, None, None),
            ("Dash Air", "-", "102", "BTD", "Anlo"),
        ],
        key=str,
    )


def test_normalized_keys_merge_padded_and_starred_codes(spark):
    ports = spark.createDataFrame([("QD ", "DOCK"), ("QD", "BAY"), ("AB", "X")], "port_code string, port_name string")
    airlines = spark.createDataFrame(
        [("Zed", "GY*", None, None, None), ("Alpha", "GY", None, None, None)],
        "airline_name string, iata_designator string, digit_code string, icao_designator string, "
        "country_or_territory string",
    )
    got = {(r.lookup, r.code): (r.name, r.raw_codes) for r in normalize_code_keys(ports, airlines).collect()}
    assert got == {("port", "QD"): ("BAY", 2), ("port", "AB"): ("X", 1), ("airline", "GY"): ("Alpha", 2)}
