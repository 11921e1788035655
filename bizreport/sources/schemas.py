"""Declared column types of the raw tables.

Money is whole pesos as ``decimal(18,0)``; percentages and USD amounts are
``decimal(18,2)``; loan timestamps carry no time zone.  Every column is
nullable: the jobs handle NULLs explicitly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 0)
PERCENT = DecimalType(18, 2)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, StructType] = {
    # billing
    "factura": _schema(
        ("numfactura", LongType()), ("fecha", DateType()), ("rutcliente", StringType()),
        ("neto", MONEY), ("iva", MONEY), ("total", MONEY), ("codpago", LongType()),
    ),
    "cliente": _schema(
        ("rutcliente", StringType()), ("nombre", StringType()), ("telefono", LongType()),
        ("codcomuna", LongType()), ("estado", StringType()), ("saldo", MONEY),
        ("credito", MONEY), ("mail", StringType()),
    ),
    "producto": _schema(
        ("codproducto", LongType()), ("descripcion", StringType()), ("valorcompradolar", PERCENT),
        ("totalstock", LongType()), ("vunitario", MONEY), ("procedencia", StringType()),
    ),
    # consulting
    "profesional": _schema(
        ("id_profesional", LongType()), ("numrun_prof", StringType()), ("nombre", StringType()),
        ("appaterno", StringType()), ("apmaterno", StringType()), ("sueldo", MONEY),
        ("comision", PERCENT), ("cod_profesion", LongType()), ("cod_comuna", LongType()),
        ("cod_isapre", LongType()),
    ),
    "asesoria": _schema(
        ("id_profesional", LongType()), ("cod_empresa", LongType()), ("honorario", MONEY),
        ("inicio_asesoria", DateType()), ("fin_asesoria", DateType()),
    ),
    "empresa": _schema(("cod_empresa", LongType()), ("nomempresa", StringType()), ("cod_sector", LongType())),
    "profesion": _schema(("cod_profesion", LongType()), ("nombre_profesion", StringType())),
    "comuna": _schema(("cod_comuna", LongType()), ("nom_comuna", StringType())),
    "isapre": _schema(("cod_isapre", LongType()), ("nombre_isapre", StringType()), ("porc_descto_isapre", PERCENT)),
    # library
    "libro": _schema(("libroid", LongType()), ("nombre_libro", StringType())),
    "ejemplar": _schema(("ejemplarid", LongType()), ("libroid", LongType())),
    "prestamo": _schema(
        ("prestamoid", LongType()), ("libroid", LongType()), ("alumnoid", LongType()),
        ("fecha_inicio", TimestampNTZType()), ("fecha_termino", TimestampNTZType()),
        ("fecha_entrega", TimestampNTZType()),
    ),
    "alumno": _schema(
        ("alumnoid", LongType()), ("nombre", StringType()), ("apaterno", StringType()), ("amaterno", StringType()),
        ("carrera", StringType()), ("porc_rebaja_multa", PERCENT),
    ),
    # payroll
    "trabajador": _schema(
        ("numrut", LongType()), ("dvrut", StringType()), ("nombre", StringType()), ("appaterno", StringType()),
        ("apmaterno", StringType()), ("direccion", StringType()), ("fecnac", DateType()), ("fecing", DateType()),
        ("sueldo_base", MONEY), ("desc_categoria", StringType()), ("cod_comuna", LongType()),
        ("nombre_afp", StringType()), ("porc_descto_afp", PERCENT), ("nombre_isapre", StringType()),
        ("porc_descto_isapre", PERCENT), ("nivel_educacion", StringType()), ("porc_bono", LongType()),
        ("cargas", ArrayType(StringType())),
        ("estados_civiles", ArrayType(_schema(("desc_estcivil", StringType()), ("fecter_estcivil", DateType())))),
    ),
    "tickets_concierto": _schema(
        ("nro_ticket", LongType()), ("numrut_t", LongType()), ("monto_ticket", MONEY), ("comisiones", ArrayType(MONEY)),
    ),
    # cards
    "cliente_inscrito": _schema(
        ("numrun", LongType()), ("dvrun", StringType()), ("pnombre", StringType()), ("appaterno", StringType()),
        ("nombre_tipo_cliente", StringType()), ("nombre_prof_ofic", StringType()), ("fecha_inscripcion", DateType()),
    ),
}

BILLING = ("factura", "cliente", "producto")
CONSULTING = ("profesional", "asesoria", "empresa", "profesion", "comuna", "isapre")
LIBRARY = ("libro", "ejemplar", "prestamo")
