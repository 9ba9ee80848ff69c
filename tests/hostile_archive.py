"""Generate an adversarial archive made up mostly of edge cases. All data, including the malformed XML, is synthetic.

Values are sampled from small pools to produce frequent key collisions, ties and near matches.
"""

from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path
from random import Random
from xml.sax.saxutils import quoteattr

from creditflow.layout import CLIENT, OPERATION, Element
from tests.support import make_extract_line, write_archive

CLIENTS = [
    None,
    "",
    " ",
    "A",
    "A",
    "A",
    "A",
    " A",
    "a",
    "B",
    "C",
    "D",
    "É",
    "😀",
    "ｚ",
    "1234567890123456",
]
ACCOUNTS = [f"{number:019d}" for number in range(1, 9)]
CONTRACTS = [
    None,
    "",
    " ",
    "0",
    "3",
    "004",
    "\t5",
    *ACCOUNTS,
    *(f" {account}1904" for account in ACCOUNTS[:4]),
]
MODALITIES = [None, "", "1904", "1904", " 1904", "0204", 'x;"y']
AMOUNTS = [
    None,
    "",
    " ",
    "0",
    "12.345",
    "-0.005",
    "12,5",
    "1.234,56",
    " 7 ",
    "\t8\n",
    "1e2",
    "-.5",
    "+3.",
    "NaN",
    "5d",
    "150",
    "199.99",
    "9999999999999999.99",
    "9999999999999999.995",
    "١٢",
]
TEXTS = [
    None,
    None,
    "",
    " ",
    "x",
    " padded ",
    "a&b<c>\"d'e",
    "tab\tline\nend\r\n.",
    "ção 😀",
    "&amp;",
    " cd='1'",
]
DATES = [
    None,
    "",
    "soon",
    "2026-04-11",
    "2026-04-12",
    "2026-5-1",
    "01/05/2026 10:00",
    "01-may-2026",
    "02-MAY-26",
    " 2026-06-01T23:59:59-03:00",
    "2026-02-30",
    "31-APR-26",
    "2026-5-1 x",
]
VALUE_POOLS = {
    "cd": CLIENTS,
    "tp": [None, "1", "1", "1", " 1", "2"],
    "tpctrl": [None, None, None, "", "1", "01", "104"],
    "congecon": [None] * 12 + ["", "A", "G ", "G"],
    "portecli": [None, None, "", "1"],
    "ipoc": [
        None,
        "",
        " ",
        "short",
        " 99100273A",
        *(f"99100273{suffix}" for suffix in "AAAAaBCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ],
    "contrt": CONTRACTS,
    "modalidade": MODALITIES,
    "detcli": [None, "", " 1234567890"],
    "caracespecial": [None, "19", "19", " 19", "2"],
    "diaatraso": [None, "0", "5", "6", " 45 ", "6.5", "-9", "99999999999", "x"],
    "estinstfin": [None, "", "1", "1", " 1", "2", "3", "9"],
    "inf.cd": [None, "", "20", " 110", "330", "0110", "K&1"],
    "inf.tp": [None, "", "0316", "0316", " 0316", "0310", "0399", "0101"],
    "inf.qtd": [None, "2", "2", "2 ", "02"],
    "gar.ident": [None] * 20 + ["", "B", " guarantor", "other\tone"],
}


def write_adversarial_archive(folder: Path, seed: int) -> None:
    rng = Random(seed)

    def generate_rows(count: int, **pools: list) -> list[dict]:
        return [
            {name: rng.choice(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]

    tables = {
        "register_files": _generate_files(),
        "register_blocks": _blocks(rng),
        "credit_ops": _generate_operations(rng),
        "account_lines": _generate_account_lines(rng),
        "reneg_dump": generate_rows(
            60,
            ind_docto=CLIENTS,
            num_oper=CONTRACTS,
            dat_procm=DATES,
            num_contr=[*CONTRACTS, "77", "1234567890123 5678"],
            val_tot_reneg=AMOUNTS,
            ind_reneg=[None, "1", "2", "2", " 1.5", "NaN", "3d"],
            num_orgnz=[None, "212", "212", "0212.0 ", "213"],
            hor_atulz=DATES,
        ),
        "runoff_list": generate_rows(
            12,
            conta=CONTRACTS,
            flag=[None, "1", " 01", "1.9", "0", "", "S", "11", "1e0"],
        ),
        "blocked_list": generate_rows(
            8, num_cta_catao=CONTRACTS, modalidade=MODALITIES
        ),
        "id_substitutions": generate_rows(14, cd=CLIENTS, cdtratado=CLIENTS),
        "id_exclusions": generate_rows(25, cd=CLIENTS, contrt=CONTRACTS),
        "lookup_lines": _generate_lookup_lines(rng),
        "delivered_lines": _generate_delivered_lines(rng),
    }
    for table in tables.values():
        rng.shuffle(table)
    write_archive(folder, tables)


def _random_value(rng: Random, element: Element, field: str) -> str | None:
    if pool := VALUE_POOLS.get(f"{element.field}.{field}") or VALUE_POOLS.get(field):
        return rng.choice(pool)
    if field in ("vlrcontr", "vlrcontbr", "valor", "provconsttd", "v20", "v110"):
        return rng.choice(AMOUNTS)
    if element.field == "venc":
        return rng.choice(AMOUNTS) if rng.random() < 0.08 else None
    return None if element == CLIENT else rng.choice(TEXTS)


def _random_staged_element(rng: Random, element: Element, nested: bool = True) -> dict:
    def generate_nullable_child(child: Element) -> dict | None:
        return rng.choice([None, {}, *[_random_staged_element(rng, child)] * 6])

    values = {field: _random_value(rng, element, field) for field in element.fields}
    for child in element.children if nested else ():
        items = [
            generate_nullable_child(child) for _ in range(rng.choice([0, 1, 1, 2, 3]))
        ]
        values[child.field] = (
            rng.choice([None, items, items, items])
            if child.repeats
            else generate_nullable_child(child)
        )
    return values


def _generate_operations(rng: Random) -> list[dict]:
    rows: list[dict] = []
    for i in range(300):
        new_row = {
            **_random_staged_element(rng, CLIENT, nested=False),
            **_random_staged_element(rng, OPERATION),
            "dt_data": rng.choice(
                ["20260131", "20260228", "20260331", "20260430", "2026-1"]
            ),
            "op_pos": rng.randrange(3),
        }
        if i % 50 == 0:
            new_row["cosif"] = "bell\x07"
        loaded_at = datetime(
            2026, rng.randrange(2, 5), 8, rng.choice([0, 2, 23]), rng.choice([0, 59])
        )
        content = rng.choice(rows) if rows and rng.random() < 0.15 else new_row
        rows.append({**content, "op_id": i * 7 - 100, "loaded_at": loaded_at})
    return rows


def _generate_files() -> list[dict]:
    declaration = '<?xml version="1.0" encoding="UTF-8"?>\n'
    files = [
        (
            "b 20260531+1.xml",
            declaration + '<Doc3040 CNPJ="1" NomeResp="A &amp;amp; B > C" cnpj="2">',
        ),
        (
            "a_202605319.xml",
            declaration
            + "<!-- <Doc3040 CNPJ='0'> -->\n<Doc3040\n Parte='2' TpArq=' '>",
        ),
        ("a_202605319.xml", declaration + '<Doc3040 Parte="3">'),
        ("undated.xml", '\n <Doc3040 DtBase=" ../5: é% " CNPJ="99100273">'),
        ("broken.xml", declaration + '<Doc3040 DtBase="2026-01" CNPJ=1>'),
        ("20260430.xml", declaration + "<Doc3040>"),
        ("empty_20260630.xml", declaration + "<Doc3040>"),
    ]
    return [
        {"file_id": 8 + i, "file_name": name, "prolog": prolog}
        for i, (name, prolog) in enumerate(files)
    ]


def _render_xml(rng: Random, element: Element, values: dict) -> str:
    attributes = [
        f"{name}={quoteattr(values[field])}"
        for name, field in zip(element.attributes, element.fields)
        if values.get(field) is not None
    ]
    children = []
    for child in element.children:
        child_data = values.get(child.field)
        children += [
            _render_xml(rng, child, item or {})
            for item in ((child_data or []) if child.repeats else [child_data])
        ]
        if rng.random() < 0.05:
            children.append(_render_xml(rng, child, _random_staged_element(rng, child)))
    if rng.random() < 0.05:
        attributes.append(
            rng.choice(
                [
                    f'{element.attributes[0].swapcase()}="case"',
                    'Extra=""',
                    'x:Tp = "ns"',
                ]
            )
        )
    if rng.random() < 0.06:
        unexpected_nodes = [
            '<op Contrt="1"/>',
            "<Sicor A='1'><Op/><Inf/></Sicor>",
            "<INF></INF>",
            "<!-- <Op/> -->",
            "text",
        ]
        children.append(
            rng.choice(
                [*unexpected_nodes, "<![CDATA[<Op/>]]>", "<Estagio/>", "<Cd>child</Cd>"]
            )
        )
    if element.field == "cont" and rng.random() < 0.3:
        children.append(
            rng.choice(
                ["<Perda/>", '<Perda MotPerda=" 1" VlrPerda="3,456" vlrperda="9"/>']
            )
        )
    rng.shuffle(attributes)
    rng.shuffle(children)
    start_tag = rng.choice([" ", " ", "\r\n"]).join([f"<{element.tag}", *attributes])
    return (
        f"{start_tag}>{chr(10).join(children)}</{element.tag}>"
        if children or rng.random() < 0.2
        else f"{start_tag} />"
    )


def _blocks(rng: Random) -> list[dict]:
    texts = [
        _render_xml(rng, CLIENT, _random_staged_element(rng, CLIENT))
        for _ in range(160)
    ]
    for text in rng.sample(texts, 60):
        offset = rng.randrange(5, len(text))
        corrupted = (
            text[:offset]
            + rng.choice(["", "&", "<", '"', "\x01", "&#0;", "]]>"])
            + text[offset + 1 :]
        )
        texts.append(rng.choice([text, text[:offset], corrupted, corrupted]))
    texts += [
        "<Cli",
        "<Cli/>",
        "<Cli></Cli >\n ",
        "<Cli/>junk",
        "<Cli/><Op/>",
        "<Cli></Cli></Cli>",
        "<Client/>",
        '<Cli Cd="1" Cd="1"/>',
        '<Cli Cd="&nbsp;"/>',
        f'<Cli Cd="{chr(0xFFFF)}"/>',
        "<Cli><op></Op></Cli>",
    ]
    return [
        {
            "block_id": i * 3,
            "file_id": rng.choice([8, 8, 8, 9, 10, 11, 12, 13, 99]),
            "block_text": text,
        }
        for i, text in enumerate(rng.sample(texts, len(texts)))
    ]


def _generate_account_lines(rng: Random) -> list[dict]:
    def generate_line() -> str:
        full_line = make_extract_line(
            rng.choice([*ACCOUNTS, "", "\0\t", "03", "4", "5\0", "é"]),
            rng.choice(["AA"] * 12 + ["  ", "b ", "AX", "éA"]),
            rng.choice(["00000"] * 8 + ["00005", "   06", "  -45", "n/a  ", "1 999"]),
            rng.choice("NNNNNN sS"),
            rng.choice(["212"] * 8 + ["000", "999"]),
        )
        return full_line[: rng.choice([600] * 8 + [0, 174, 175, 591, 592])]

    return [
        {
            "line_id": i,
            "file_name": rng.choice(["day1", "day2"]),
            "line_text": generate_line(),
        }
        for i in range(60)
    ]


def _generate_lookup_lines(rng: Random) -> list[dict]:
    field_values = [
        "",
        '""',
        "007",
        " 1 ",
        '"a,b"',
        '"say ""hi"""',
        "back\\slash",
        "#1",
        "null",
    ]
    columns = "CONTA conta Conta num_cta_catao FLAG flag mod Cd cd cpf cd_tratado Contrt".split()
    lines = []
    for lookup in ("runoff", "blocked", "substitution", "exclusion", "other"):
        for file in ("one.csv", "two.txt"):
            rows = [
                ",".join(rng.choices(field_values, k=rng.randrange(9)))
                for _ in range(12)
            ]
            lines += [
                (lookup, file, text)
                for text in (" ", ",".join(rng.sample(columns, 6)), *rows)
            ]
        records = [
            {name: rng.choice([None, "", " 01", 7]) for name in rng.sample(columns, 4)}
            for _ in range(12)
        ]
        lines += [
            (lookup, "three.JSONL", text)
            for text in (*map(json.dumps, records), '{"cd": "1", "con', "")
        ]
    return [
        {"line_id": i, "lookup_name": lookup, "file_name": file, "line_text": text}
        for i, (lookup, file, text) in enumerate(lines)
    ]


def _generate_delivered_lines(rng: Random) -> list[dict]:
    def generate_tag(prefix: str, suffix: str, **pools: list) -> str:
        values = {name: rng.choice(pool) for name, pool in pools.items()}
        return (
            prefix
            + "".join(
                f' {name}="{value}"'
                for name, value in values.items()
                if value is not None
            )
            + suffix
        )

    def generate_line() -> str:
        if rng.random() < 0.02:
            return generate_tag(
                "<Doc3040",
                ">",
                CNPJ=[None, "99100273", ""],
                TotalCli=[None, "12", " 1", "1" * 19],
            )
        operation = generate_tag(
            " <Op",
            rng.choice([">", "></Op>"]),
            IPOC=VALUE_POOLS["ipoc"],
            Contrt=CONTRACTS,
            Mod=MODALITIES,
        )
        return rng.choice(
            [
                generate_tag("<Cli", ">", Cd=CLIENTS),
                operation,
                operation,
                generate_tag("  <Venc", "/>", v20=AMOUNTS, v999=AMOUNTS, xv1=AMOUNTS),
                generate_tag("\t<Inf", "/>", Tp=VALUE_POOLS["inf.tp"]),
                generate_tag(
                    "  <ContInstFinRes4966", ">", EstInstFin=VALUE_POOLS["estinstfin"]
                ),
                generate_tag(
                    "   <Estagio", "/>", Motivo=[None, ""], DtAlocacao=[None, "2025-11"]
                ),
                rng.choice(
                    ['  <Gar Tp="0301"/>', "", " \t", "</Doc3040>", ' <Op Contrt="cut']
                ),
                " </Op>",
                "</Cli>",
            ]
        )

    documents = [
        ("legacy", "RUNON"),
        ("legacy", "RUNOFF"),
        ("new", "RUNON"),
        ("new", "RUNOFF"),
        ("other", "OTHER"),
    ]
    rows = []
    for i in range(1500):
        producer, route = rng.choice(documents)
        metadata = {
            "doc_name": f"{producer} {route}",
            "producer": producer,
            "route": route,
            "dt_data": "20251130",
        }
        # Use sparse line IDs so that each slice of a document contains only a few lines.
        rows.append(
            {"line_id": i * 1000 - 200_000, **metadata, "line_text": generate_line()}
        )
    return [*rows, {**rows[0], "line_id": 2**62, "doc_name": "blank", "line_text": " "}]
