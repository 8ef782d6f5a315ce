"""A hand-worked catalogue and review set with known answers (all rows made up for the tests)."""

from reviewlens import schemas

S = schemas.SPORTS_RANK_KEY


def meta_rows():
    base = dict(imUrl=None, related=None, categories=None)
    return [
        dict(asin="A", title="Pocket knife", description="<b>Sharp</b> blade, steel &amp; wood", brand="Acme", price=10.0, salesRank={S: 1}, **base),
        dict(asin="B", title="", description=None, brand="Acme", price=40.0, salesRank={S: 4}, **base),
        dict(asin="C", title=None, description="", brand="Bolt", price=None, salesRank={"Toys": 9}, **base),
        dict(asin="D", title="Tent", description="The tent", brand="", price=70.0, salesRank=None, **base),
        dict(asin="E", title="Rope", description="Long rope", brand=None, price=20.0, salesRank={S: 6}, **base),
    ]


def review_rows():
    def r(asin, who, overall, helpful):
        return dict(reviewerID=who, asin=asin, reviewerName=None, helpful=helpful, reviewText="body", overall=float(overall),
                    summary="head", unixReviewTime=1, reviewTime="01 01, 2001")

    return [
        r("A", "u1", 5, [1, 2]),
        r("A", "u2", 1, [3, 4]),
        r("A", "u3", 3, [0, 0]),
        r("B", "u1", 4, [0, 0]),
        r("C", "u2", 5, [1, 4]),
        r("D", "u3", 2, [0, 5]),
        r("Z", "u1", 5, [2, 2]),
    ]


def frames(spark):
    meta = spark.createDataFrame([tuple(row[f.name] for f in schemas.META.fields) for row in meta_rows()], schemas.META)
    reviews = spark.createDataFrame([tuple(row[f.name] for f in schemas.REVIEWS.fields) for row in review_rows()], schemas.REVIEWS)
    return reviews, meta
