"""One exported ledger as lazy typed and clean DataFrames."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import clean
from ledgerflow.operators.numbers import with_packed_ids
from ledgerflow.sources import exports


class Ledger:
    """Lazy views of an export folder.

    `root` holds one Parquet table per export: btc_tx, btc_vout, btc_vin,
    export_lines and watchlist (file or folder named `<table>.parquet`).
    If `clean_root` names a folder written by `plans.ingest.write_clean_tables`
    (typed transactions, outputs and inputs, and their clean forms), those
    tables are read instead of being parsed and de-duplicated again, which is
    how a large ledger should be analysed repeatedly.

    Each property is built once per Ledger, so queries that use a table twice
    share one plan fragment and Spark can reuse its exchanges.
    """

    def __init__(self, spark: SparkSession, root: str, clean_root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.clean_root = clean_root.rstrip("/") if clean_root else None

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Ledger") -> "Ledger":
        """`source` itself when it is a Ledger, else a Ledger over the export folder it names."""
        return source if isinstance(source, Ledger) else cls(spark, source)

    @classmethod
    def from_text(
        cls,
        spark: SparkSession,
        folder: str,
        transactions: str = "transactions.csv",
        outputs: str = "vout.csv",
        inputs: str = "vin.csv",
        watchlist: str | None = None,
    ) -> "Ledger":
        """A Ledger over raw comma-separated exports in `folder` (file names relative to it).

        `watchlist`, if given, names a landed watchlist table; without it, jobs
        need their address passed explicitly.
        """
        base = folder.rstrip("/")
        raw = {
            "raw_transactions": exports.read_export_text(spark, f"{base}/{transactions}", "btc_tx"),
            "raw_outputs": exports.read_export_text(spark, f"{base}/{outputs}", "btc_vout"),
            "raw_inputs": exports.read_export_text(spark, f"{base}/{inputs}", "btc_vin"),
        }
        if watchlist:
            raw["watchlist"] = exports.read_table(spark, watchlist, "watchlist")
        return cls.from_frames(spark, **raw)

    @classmethod
    def from_frames(cls, spark: SparkSession, **raw: DataFrame) -> "Ledger":
        """A Ledger over DataFrames already in the landed all-text form.

        Accepts raw_transactions, raw_outputs, raw_inputs, export_lines and
        watchlist, for example read from text files with
        `sources.read_export_text`.
        """
        allowed = {"raw_transactions", "raw_outputs", "raw_inputs", "export_lines", "watchlist"}
        unknown = set(raw) - allowed
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        ledger = cls(spark, root="")
        ledger.__dict__.update(raw)
        return ledger

    def path(self, table: str) -> str:
        return f"{self.root}/{table}.parquet"

    # Landed exports, all text, read with declared schemas.
    @cached_property
    def raw_transactions(self) -> DataFrame:
        return exports.read_table(self.spark, self.path("btc_tx"), "btc_tx")

    @cached_property
    def raw_outputs(self) -> DataFrame:
        return exports.read_table(self.spark, self.path("btc_vout"), "btc_vout")

    @cached_property
    def raw_inputs(self) -> DataFrame:
        return exports.read_table(self.spark, self.path("btc_vin"), "btc_vin")

    @cached_property
    def export_lines(self) -> DataFrame:
        return exports.read_table(self.spark, self.path("export_lines"), "export_lines")

    @cached_property
    def watchlist(self) -> DataFrame:
        return exports.read_table(self.spark, self.path("watchlist"), "watchlist")

    # Typed rows, repeats kept.
    @cached_property
    def transactions(self) -> DataFrame:
        return self._clean("transactions", lambda: exports.load_transactions(self.raw_transactions))

    @cached_property
    def outputs(self) -> DataFrame:
        return self._clean("outputs", lambda: exports.load_outputs(self.raw_outputs))

    @cached_property
    def inputs(self) -> DataFrame:
        return self._clean("inputs", lambda: exports.load_inputs(self.raw_inputs))

    @cached_property
    def parsed_lines(self) -> DataFrame:
        return exports.parse_export_lines(self.export_lines)

    # Clean tables: one row per key.
    def _clean(self, name: str, derive) -> DataFrame:
        if self.clean_root:
            return self.spark.read.parquet(f"{self.clean_root}/{name}")
        return derive()

    @cached_property
    def clean_transactions(self) -> DataFrame:
        return self._clean("clean_transactions", lambda: clean.dedup_transactions(self.transactions))

    @cached_property
    def clean_outputs(self) -> DataFrame:
        return self._clean("clean_outputs", lambda: clean.dedup_outputs(self.outputs))

    @cached_property
    def clean_inputs(self) -> DataFrame:
        return self._clean("clean_inputs", lambda: clean.dedup_inputs(self.inputs))

    @cached_property
    def packed(self) -> "Ledger":
        """This ledger with packed transaction ids, for jobs that match transactions but don't compare their ids."""
        return _PackedLedger(self)

    @cached_property
    def watched(self) -> DataFrame:
        from ledgerflow.operators.watch import watchlist_entries

        return watchlist_entries(self.watchlist)

    def address_labelled(self, label: str, braced: bool = True) -> str | None:
        """The watchlist address carrying exactly `label` (the braced entry when asked).

        The watchlist is a small hand-kept table; only this one value is fetched.
        """
        rows = self.watchlist.where(F.col("label") == label)
        if braced:
            rows = rows.where(F.col("address").startswith("{"))
        first = rows.select(F.min("address").alias("a")).first()
        return first["a"] if first else None

    # Default addresses of the two traces.
    DONATION_LABEL = "Leak site donations"
    RANSOM_LABEL = "File-locker ransom collector"

    def donation_address(self) -> str | None:
        return self.address_labelled(self.DONATION_LABEL, braced=True)

    def ransom_address(self) -> str | None:
        return self.address_labelled(self.RANSOM_LABEL, braced=False)


class _PackedLedger(Ledger):
    """A ledger's tables with packed transaction ids, each read only when it is used."""

    def __init__(self, source: Ledger):
        typed = ("transactions", "outputs", "inputs")
        derived = {*typed, *(f"clean_{name}" for name in typed)}
        self.__dict__.update({k: v for k, v in source.__dict__.items() if k not in derived}, source=source, packed=self)

    def _clean(self, name: str, derive) -> DataFrame:
        if name.startswith("clean_") and not self.clean_root:
            return derive()
        return with_packed_ids(getattr(self.source, name))
