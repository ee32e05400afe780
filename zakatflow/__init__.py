"""zakatflow: a Spark ledger of a per-person charitable levy paid in rice or cash.

It prices household payments from a tariff, turns overpayments into donations,
rolls collections up a two-level area hierarchy, admits disbursements against
stock, keeps an audit trail and exports per-unit reports, all as DataFrame jobs.
"""

from .ledger import Ledger
from .sources.tables import load_ledger, read_table

__all__ = ["Ledger", "load_ledger", "read_table"]
