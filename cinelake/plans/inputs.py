"""Lazily derived silver and gold frames of one landing folder.

All frames are lazy plans, so Catalyst prunes columns and pushes filters
down to the scans of whichever query uses them.  The rating messages are
by far the largest input: when the folder's lake holds silver ratings and
a gold fact built from exactly the current raw files, jobs read those typed
Parquet tables instead of parsing the messages again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cinelake.functions import calendar, genres, numbers, text
from cinelake.operators import analytics, star, users
from cinelake.session import code_digest
from cinelake.sources import ingest, messages
from cinelake.sources.ingest import parse_member_lines, parse_movie_lines, parse_tag_lines
from cinelake.sources.lake import Lake
from cinelake.sources.messages import decode_messages, parse_rating_values
from cinelake.sources.raw import RawInputs, input_fingerprint

STAR_MANIFEST = "star"
STAR_INPUTS = ["movie_lines", "member_lines", "rating_messages"]
# Modules whose code decides the content of the silver ratings and gold fact.
STAR_CODE = (text, numbers, genres, calendar, ingest, messages, star)


@dataclass
class Inputs:
    spark: SparkSession
    folder: str
    _lake: Lake | None = field(default=None, repr=False)
    _star_current: bool | None = field(default=None, repr=False)

    @property
    def raw(self) -> RawInputs:
        return RawInputs(self.spark, self.folder)

    @property
    def lake(self) -> Lake:
        if self._lake is None:
            self._lake = Lake.for_source(self.spark, self.folder)
        return self._lake

    def star_fingerprint(self) -> dict[str, str]:
        """Raw file listings plus the code that types them into the star."""
        prints = input_fingerprint(self.spark, self.folder, STAR_INPUTS)
        prints["code"] = code_digest(*STAR_CODE)
        return prints

    def star_is_current(self) -> bool:
        """True when the lake's silver ratings and gold fact match the raw files."""
        if self._star_current is None:
            self._star_current = self.lake.built_from(STAR_MANIFEST, self.star_fingerprint())
        return self._star_current

    # silver
    def movies(self, keep_source: bool = False) -> DataFrame:
        return parse_movie_lines(self.raw.movie_lines(), keep_source=keep_source)

    def users(self, keep_source: bool = False, with_country: bool = False) -> DataFrame:
        return parse_member_lines(self.raw.member_lines(), keep_source=keep_source, with_country=with_country)

    def tags(self) -> DataFrame:
        return parse_tag_lines(self.raw.tag_lines())

    def messages(self) -> DataFrame:
        return decode_messages(self.raw.rating_messages())

    def parsed_ratings(self) -> DataFrame:
        return parse_rating_values(self.raw.rating_messages())

    def ratings(self) -> DataFrame:
        if self.star_is_current():
            return self.lake.read("silver", "ratings")
        return self.parsed_ratings()

    # gold and derived
    def built_fact(self) -> DataFrame:
        return star.fact_ratings(self.parsed_ratings(), self.movies(), self.users())

    def fact(self) -> DataFrame:
        if self.star_is_current():
            return self.lake.read("gold", "fact_ratings")
        return self.built_fact()

    def liked(self) -> DataFrame:
        return analytics.with_liked(self.fact())

    def movie_genres(self) -> DataFrame:
        return analytics.movie_genres(self.movies())

    def profiles(self) -> DataFrame:
        return users.user_profiles(self.users(keep_source=True))

    def history(self) -> DataFrame:
        return users.user_history(self.fact(), self.movies())
