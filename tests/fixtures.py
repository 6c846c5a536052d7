"""Small hand-made feed tables written as Parquet folders for the tests.

All values are made up for the tests. The golden table has a key delivered
twice in every feed, a key with no place, sentinels in several columns, every
follower-count form, boundary ages and boundary years.
"""

from __future__ import annotations

import os

import pandas as pd

ERR = "User Info Error"

# ind, poster_name, follower_count, category, country, timestamp, first_name, last_name, age, date_joined
GOLDEN = [
    (1, "ann", "25k", "art", "Chile", "2018-01-01 00:00:00", "Ann", "A", 18, "2015-01-01 00:00:00"),
    (2, "bob", "25k", "art", "Chile", "2022-12-31 23:59:59", "Bob", "B", 24, "2020-12-31 23:59:59"),
    (3, "cy", "2M", "diy", "Chile", "2017-12-31 23:59:59", "Cy", "C", 25, "2014-12-31 23:59:59"),
    (4, ERR, ERR, "travel", "Peru", "2023-01-01 00:00:00", ERR, "D", 50, "2016-03-01 00:00:00"),
    (5, "eve", "1.5k", ERR, ERR, "2020-06-15 12:00:00", "Eve", "E", 17, "2016-03-01 00:00:00"),
    (6, "fay", "300", "diy", "Kenya", "2020-06-15 12:00:00", "Fay", "F", 51, "2017-03-01 00:00:00"),
    (6, "fay", "300", "diy", "Kenya", "2020-06-15 12:00:00", "Fay", "F", 51, "2017-03-01 00:00:00"),
    (7, "gus", "900", "art", None, None, "Gus", "G", None, "2021-01-01 00:00:00"),
]


def pin_frame(rows) -> pd.DataFrame:
    """Raw post rows from (ind, poster_name, follower_count, category) tuples."""
    out = []
    for ind, poster, fc, cat in rows:
        out.append(
            {
                "index": ind,
                "unique_id": f"id-{ind}",
                "title": f"Post {ind}",
                "description": "words",
                "poster_name": poster,
                "follower_count": fc,
                "tag_list": "a,b",
                "is_image_or_video": "image",
                "image_src": f"https://img.example/{ind}.jpg",
                "downloaded": 1,
                "save_location": f"Local save in /data/{cat}",
                "category": cat,
            }
        )
    df = pd.DataFrame(out)
    df["index"] = df["index"].astype("int64")
    df["downloaded"] = df["downloaded"].astype("Int64")
    return df


def geo_frame(rows) -> pd.DataFrame:
    """Raw place rows from (ind, country, timestamp, latitude, longitude) tuples."""
    df = pd.DataFrame(rows, columns=["ind", "country", "timestamp", "latitude", "longitude"])
    df = df[["ind", "timestamp", "latitude", "longitude", "country"]]
    df["ind"] = df["ind"].astype("int64")
    df["latitude"] = df["latitude"].astype("float64")
    df["longitude"] = df["longitude"].astype("float64")
    return df


def user_frame(rows) -> pd.DataFrame:
    """Raw user rows from (ind, first_name, last_name, age, date_joined) tuples."""
    df = pd.DataFrame(rows, columns=["ind", "first_name", "last_name", "age", "date_joined"])
    df["ind"] = df["ind"].astype("int64")
    df["age"] = df["age"].astype("Int64")
    return df


def write_tables(folder: str, pin: pd.DataFrame, geo: pd.DataFrame, user: pd.DataFrame) -> str:
    os.makedirs(folder, exist_ok=True)
    pin.to_parquet(os.path.join(folder, "pin_posts.parquet"), index=False)
    geo.to_parquet(os.path.join(folder, "geo_points.parquet"), index=False)
    user.to_parquet(os.path.join(folder, "user_profiles.parquet"), index=False)
    return folder


def write_golden(folder: str) -> str:
    pin = pin_frame([(r[0], r[1], r[2], r[3]) for r in GOLDEN])
    geo = geo_frame([(r[0], r[4], r[5], -33.5, -70.625) for r in GOLDEN if r[0] != 7])
    user = user_frame([(r[0], r[6], r[7], r[8], r[9]) for r in GOLDEN])
    return write_tables(folder, pin, geo, user)
