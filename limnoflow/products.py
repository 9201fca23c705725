"""Definitions of the two published products: variables, distribution family and CSV layout."""

from __future__ import annotations

from dataclasses import dataclass

# Standard names of the published variables.
STABILITY = "SchmidtStability_Jm2_mean"
THERMOCLINE = "ThermoclineDepth_m_mean"
MIXED = "Mixed_binary_mean"

# The only parameter of a Bernoulli forecast.
PROBABILITY = "prob"


@dataclass(frozen=True)
class Product:
    """A submission type, delivered as ``<name>-<issue date>-<model>.csv``."""

    name: str
    family: str
    variables: tuple[str, ...]
    csv_columns: tuple[str, ...]

    @property
    def marker(self) -> str:
        """The variable whose presence in the ledger marks a run as published."""
        return self.variables[0]


PHYSICAL_METRICS = Product(
    name="physical-metrics",
    family="ensemble",
    variables=(STABILITY, THERMOCLINE),
    csv_columns=(
        "parameter",
        "datetime",
        "variable",
        "prediction",
        "reference_datetime",
        "site_id",
        "model_id",
        "project_id",
        "duration",
        "depth_m",
        "family",
    ),
)

MIXED_BINARY = Product(
    name="mixed-binary",
    family="bernoulli",
    variables=(MIXED,),
    csv_columns=(
        "datetime",
        "reference_datetime",
        "variable",
        "site_id",
        "prediction",
        "model_id",
        "project_id",
        "duration",
        "depth_m",
        "parameter",
        "family",
    ),
)

PRODUCTS = (PHYSICAL_METRICS, MIXED_BINARY)
