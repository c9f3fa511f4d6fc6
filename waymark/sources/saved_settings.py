"""Settings saved through each site's settings form, which override those in an export."""

from pyspark.sql import DataFrame, SparkSession

from waymark.operators.saves import FORM_SWITCHES, apply_forms, get_latest_forms
from waymark.sources.export import conform_to_schema
from waymark.storage.scratch import materialize
from waymark.storage.tables import Table

_REQUEST_SCHEMA = {"site_id": "long", "saved_at": "timestamp", "save_id": "long"}
_FORM_SCHEMA = (
    _REQUEST_SCHEMA
    | dict.fromkeys(FORM_SWITCHES, "boolean")
    | {"exclude_pages": "string"}
)


class SavedSettings:
    """Saved settings and pending rebuilds, stored as two tables in an output folder.

    `site_settings` holds each site's latest accepted form. `rebuild_requests` holds the sites that
    have not been published since that form was saved.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._forms = Table(spark, f"{output}/site_settings", ["site_id"])
        self._requests = Table(spark, f"{output}/rebuild_requests", ["site_id"])

    def store(self, forms: DataFrame, sites: DataFrame) -> None:
        """Upsert the latest form for each of `sites`, if it is newer than the stored one.

        `forms` is the output of `parse_accepted_forms`. Rebuild requests are written first, so a
        failure between the two writes cannot lose a request.
        """
        stored_versions = self.forms().selectExpr(
            "site_id", "struct(saved_at, save_id) AS stored"
        )
        newer_forms = materialize(
            get_latest_forms(forms)
            .join(sites, "site_id", "left_semi")
            .join(stored_versions, "site_id", "left")
            .where("stored IS NULL OR struct(form.saved_at, form.save_id) > stored")
            .select("site_id", "form.*"),
            "forms",
        )
        if not newer_forms.isEmpty():
            self._requests.upsert(newer_forms.select(*_REQUEST_SCHEMA))
            self._forms.upsert(newer_forms)

    def forms(self) -> DataFrame:
        """Return the current form for each site."""
        return self._forms.read(if_absent=_FORM_SCHEMA)

    def laid_over(self, sites: DataFrame) -> DataFrame:
        """Override the settings in `sites` with any saved ones and materialize the result."""
        if not self._forms.exists():
            return sites
        return materialize(
            conform_to_schema(apply_forms(sites, self.forms()), "sites"), "sites"
        )

    def requested(self) -> DataFrame:
        """Return the sites with a pending rebuild request."""
        return self._requests.read(if_absent=_REQUEST_SCHEMA).select("site_id")

    def settle(self, published_sites: DataFrame) -> None:
        """Delete the rebuild requests for `published_sites`."""
        if self._requests.exists():
            self._requests.clear(
                self.requested().join(published_sites, "site_id", "left_semi")
            )
