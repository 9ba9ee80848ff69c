"""The register's XML layout, from which every schema, flat column list and writer is derived.

An operation has three representations. In XML it is an ``Op`` element. A *staged* row holds the operation with
its client's attributes and its children nested as structs and arrays. A *flat* row holds string columns for a
single element of each child type, matching the content of the delivered documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Maturity bucket codes, in the order required by the regulator.
BUCKET_CODES = (
    20,
    40,
    60,
    80,
    110,
    120,
    130,
    140,
    150,
    160,
    165,
    170,
    175,
    180,
    190,
    199,
    205,
    210,
    220,
    230,
    240,
    245,
    250,
    255,
    260,
    270,
    280,
    290,
    310,
    320,
    330,
)
BUCKET_COLUMNS = tuple(f"v{code}" for code in BUCKET_CODES)
VALUE_COLUMNS = ("vlrcontr", "vlrcontbr", *BUCKET_COLUMNS)
AMOUNT_COLUMNS = tuple(f"{name}_amount" for name in VALUE_COLUMNS)

# Routes: continuing operations, run-off operations (being wound down), and both combined.
RUNON = "RUNON"
RUNOFF = "RUNOFF"
ALL_ROUTES = "FIS"
ROUTES = (RUNON, RUNOFF)

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'


@dataclass(frozen=True)
class Element:
    """Definition of an XML element type, with attributes and children in serialization order.

    ``field`` is the element's field name in its staged parent; ``prefix`` is prepended to its flat column names.
    """

    tag: str
    attributes: tuple[str, ...]
    children: tuple[Element, ...] = ()
    field: str = ""
    prefix: str = ""
    repeats: bool = False

    @property
    def fields(self) -> tuple[str, ...]:
        """Field names of the attributes in staged rows."""
        return tuple(
            "modalidade" if name == "Mod" else name.lower() for name in self.attributes
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """Column names of the attributes in flat rows."""
        return tuple(self.prefix + name for name in self.fields)

    @property
    def end_tag(self) -> str:
        return f"</{self.tag}>"

    def walk(self) -> Iterator[Element]:
        """Yield this element and its descendants in document order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def struct_type(self) -> StructType:
        """Build the element's staged schema: string attributes followed by nested children."""
        schema = StructType([StructField(name, StringType()) for name in self.fields])
        for child in self.children:
            schema.add(
                child.field,
                (
                    ArrayType(child.struct_type())
                    if child.repeats
                    else child.struct_type()
                ),
            )
        return schema


# Element and attribute names are defined by the regulator.
MATURITY = Element("Venc", BUCKET_COLUMNS, field="venc")
COLLATERAL = Element(
    "Gar",
    ("Tp", "Ident", "PercGar", "VlrOrig", "VlrData", "DtReav"),
    field="gar",
    prefix="gar_",
    repeats=True,
)
INFO = Element(
    "Inf",
    ("Cd", "Ident", "Tp", "Valor", "Perc", "Qtd"),
    field="inf",
    prefix="info_",
    repeats=True,
)
STAGE = Element(
    "Estagio", ("Motivo", "DtAlocacao"), field="estagio", prefix="stage_", repeats=True
)
ACCOUNTING = Element(
    "ContInstFinRes4966",
    ("ClasAtFin", "EstInstFin", "VlrContBr", "TJE", "CartProvMin", "RendMes"),
    children=(STAGE,),
    field="cont",
    prefix="cont_",
)
OPERATION = Element(
    "Op",
    (
        "IPOC",
        "Contrt",
        "Mod",
        "Cosif",
        "OrigemRec",
        "Indx",
        "PercIndx",
        "VarCamb",
        "CEP",
        "TaxEft",
        "DtContr",
        "VlrContr",
        "NatuOp",
        "DtVencOp",
        "ClassOp",
        "ProvConsttd",
        "DtaProxParcela",
        "VlrProxParcela",
        "QtdParcelas",
        "DiaAtraso",
        "DetCli",
        "CaracEspecial",
        "VlrContBr",
    ),
    children=(MATURITY, COLLATERAL, INFO, ACCOUNTING),
    field="ops",
    repeats=True,
)
CLIENT = Element(
    "Cli",
    (
        "Cd",
        "Tp",
        "Autorzc",
        "PorteCli",
        "IniRelactCli",
        "FatAnual",
        "ClassCli",
        "TpCtrl",
        "CongEcon",
    ),
    children=(OPERATION,),
    field="clients",
    repeats=True,
)
HEADER = Element(
    "Doc3040",
    (
        "DtBase",
        "CNPJ",
        "Remessa",
        "Parte",
        "TpArq",
        "TotalCli",
        "NomeResp",
        "EmailResp",
        "TelResp",
        "MetodApPE",
        "MetodDifTJE",
    ),
)

# Loss elements are nested under the accounting element in source files, but are never delivered.
LOSS = Element("Perda", ("MotPerda", "VlrPerda"), field="perda", repeats=True)

ELEMENTS = {element.tag: element for element in (HEADER, *CLIENT.walk())}
FLAT_COLUMNS = tuple(name for element in CLIENT.walk() for name in element.columns)
