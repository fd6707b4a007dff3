"""feedmart loads a distributor's daily transaction files into a warehouse using Apache Spark."""

from feedmart.plans.current_stock import rebuild_current_stock
from feedmart.plans.landing import land_files
from feedmart.plans.lots import LOTS
from feedmart.plans.organisations import merge_organisations
from feedmart.plans.stock import STOCK
from feedmart.plans.street_sales import STREET_SALES, retract_sales, run_street_sales
from feedmart.session import build_session
from feedmart.settings import RouteRule, Settings
from feedmart.sources.deliveries import FileLayout
from feedmart.sources.warehouse import Warehouse

__all__ = [
    "LOTS",
    "STOCK",
    "STREET_SALES",
    "FileLayout",
    "RouteRule",
    "Settings",
    "Warehouse",
    "build_session",
    "land_files",
    "merge_organisations",
    "rebuild_current_stock",
    "retract_sales",
    "run_street_sales",
]
