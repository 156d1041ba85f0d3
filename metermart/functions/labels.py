"""Display labels and bands used by the trip features and dashboard reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day shifts by pickup hour: 6-11 morning, 12-17 afternoon, 18-23 night, else early morning.
SHIFT_MORNING = "Manhã"
SHIFT_AFTERNOON = "Tarde"
SHIFT_NIGHT = "Noite"
SHIFT_EARLY = "Madrugada"

# Distance bands: up to 2 miles short, up to 5 medium, otherwise long.
BAND_SHORT = "Curta"
BAND_MEDIUM = "Média"
BAND_LONG = "Longa"

# Vendor display names: code 1, and every other code.
VENDOR_CODE1 = "Creative Mobile"
VENDOR_OTHER = "VeriFone Inc"

# Payment labels for codes 1 to 4, and every other code.
PAYMENT_LABELS = {1: "Cartão de Crédito", 2: "Dinheiro", 3: "Sem Cobrança", 4: "Disputa"}
PAYMENT_UNKNOWN = "Desconhecido"

# Weekday names, Sunday = 0 to Saturday = 6.
WEEKDAY_NAMES = ["Domingo", "Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado"]


def day_shift(hour: Column) -> Column:
    return (
        F.when(hour.between(6, 11), SHIFT_MORNING)
        .when(hour.between(12, 17), SHIFT_AFTERNOON)
        .when(hour.between(18, 23), SHIFT_NIGHT)
        .otherwise(SHIFT_EARLY)
    )


def distance_band(miles: Column) -> Column:
    return (
        F.when(miles <= 2, BAND_SHORT)
        .when((miles > 2) & (miles <= 5), BAND_MEDIUM)
        .otherwise(BAND_LONG)
    )


def vendor_label(vendor_id: Column) -> Column:
    return F.when(vendor_id == 1, VENDOR_CODE1).otherwise(VENDOR_OTHER)


def payment_label(payment_type: Column) -> Column:
    expr = None
    for code, name in PAYMENT_LABELS.items():
        expr = F.when(payment_type == code, name) if expr is None else expr.when(payment_type == code, name)
    return expr.otherwise(PAYMENT_UNKNOWN)


def weekday_label(weekday: Column) -> Column:
    expr = None
    for i, name in enumerate(WEEKDAY_NAMES):
        expr = F.when(weekday == i, name) if expr is None else expr.when(weekday == i, name)
    return expr
