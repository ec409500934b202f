"""Fifteen synthetic registrations whose expected results can be calculated by hand.

They include a duplicate row, a model with a gap year, a tie, a leap day and a partial year.
"""

from platebook.settings import YearRange
from tests.support import make_registration

SMALL_MARKET_YEARS = YearRange(2019, 2021)

SMALL_MARKET = [
    make_registration("2019-01-15", maker="TAVRINO", model="QUILLO"),
    make_registration("2019-01-15", maker=" tavrino "),
    make_registration("2019-01-20", model="DOVRIN", colour="red", state="Brenmark"),
    make_registration(
        "2019-01-31",
        maker="HESKO-VARN",
        model="NOTHUN",
        colour="black",
        state="F.D. PORT",
    ),
    make_registration("2020-02-28", colour=None, state="Dealer Portal"),
    make_registration("2020-02-29", maker="HESKO VARN", model="NOTHUN", colour="black"),
    make_registration("2020-06-01", maker="OKKARO", model="410d", fuel="hybrid_petrol"),
    make_registration("2021-01-10", model="DOVRIN", colour="red", state="Brenmark"),
    make_registration("2021-01-10", model="DOVRIN", colour="red", state="Brenmark"),
    make_registration("2021-02-01", model="NEMMET", state="Dealer Portal"),
    make_registration("2021-02-02", model="NEMMET"),
    make_registration("2021-02-27", colour="red"),
    make_registration("2021-02-28", maker="OKKARO", model="eX", fuel="electric"),
    make_registration("pending", file_year=2021),
    make_registration("2018-12-31", file_year=2019),
]
