"""Incrementally maintain maker volumes from the latest edition of each reissued year."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from platebook.operators.cleaning import count_cleaned
from platebook.operators.editions import is_in_editions, get_latest_issue_dates
from platebook.settings import DEFAULT_YEARS, YearRange
from platebook.sources.releases import DraftRelease, ReleaseStore
from platebook.streaming.batches import publish_each_batch

EDITION_VOLUMES = "edition_volumes"

_GROUP_KEYS = ("file_year", "maker", "issued_on")


def start_edition_volumes_stream(
    arrivals: DataFrame,
    store: ReleaseStore,
    years: YearRange = DEFAULT_YEARS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `edition_volumes` table in `store`: registrations per file year and maker.

    An edition may span several batches and may arrive out of order. The latest issue date is
    recorded per year even if that edition has no valid rows, and counts from all older editions
    are removed or ignored.
    """

    def update_volumes(batch_df: DataFrame, draft: DraftRelease) -> None:
        stored_dates = draft.notes.get("issues", {})
        issue_dates = {
            int(year): date.fromisoformat(day) for year, day in stored_dates.items()
        }
        for year, day in get_latest_issue_dates(batch_df).items():
            issue_dates[year] = max(day, issue_dates.get(year, day))
        draft.notes["issues"] = {
            str(year): day.isoformat() for year, day in issue_dates.items()
        }

        volumes_df = count_cleaned(batch_df, _GROUP_KEYS, years).toDF(
            *_GROUP_KEYS, "registrations"
        )
        if EDITION_VOLUMES in draft:
            volumes_df = volumes_df.unionByName(draft.read(EDITION_VOLUMES))
        latest_grouped = volumes_df.filter(is_in_editions(issue_dates)).groupBy(
            *_GROUP_KEYS
        )
        draft.write(
            EDITION_VOLUMES,
            latest_grouped.agg(F.sum("registrations").alias("registrations")),
        )

    projected_df = arrivals.select(*_GROUP_KEYS, "date_reg")
    return publish_each_batch(projected_df.writeStream, store, update_volumes, every)
