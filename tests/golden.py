"""The eight-film golden catalogue as landing-area CSV files.

All names, titles and figures are made up for the tests.  Each film covers a
case of the star build: m1 fans out over two directors, two genres and two
cast categories; m3 is a remake sharing m1's title with a namesake director
and a non-dollar gross; m4 has NULL descriptive fields and no rating; m5, m6
and m7 each lack one bridge (director, cast, genre) and so have no fact rows;
m8 is a second film of the same rating as m2 with fewer votes.
"""

from __future__ import annotations

import os

from reelstar.sources.tables import CSV, Inputs, read_inputs

FILM = """id,title,year,date_published,duration,country,worlwide_gross_income,languages,production_company
m1,Alpha,2017,2017-01-15,89,USA,"$ 1,000",English,Acme
m2,Beta,2018,2018-12-31,90,"USA, UK",$ 4000,"English, French",Acme
m3,Alpha,2018,2019-01-20,119,India,INR 500,Hindi,Acme
m4,Gamma,2019,,,,,,
m5,Delta,2017,2017-01-15,120,USA,$ 9000,English,Acme
m6,Echo,2018,2018-06-01,29,UK,$ 10,English,Solo
m7,Foxtrot,2018,2018-06-02,60,UK,$ 20,English,Solo
m8,Golf,2019,2019-12-01,95,UK,$ 70,English,Solo
"""

PERSON = """id,name,height,date_of_birth,known_for_movies
d1,Ann,170,1970-03-01,"m1,m2"
d2,Bo,,,
d3,Ann,180,1980-07-09,m3
a1,Cy,175,,
a2,Di,,1990-01-01,
a3,Ed,,,
"""

FILM_DIRECTOR = """movie_id,name_id
m1,d1
m1,d2
m2,d1
m3,d3
m4,d2
m6,d1
m7,d1
m8,d2
"""

FILM_ROLE = """movie_id,name_id,category
m1,a1,actor
m1,a2,actress
m1,a3,actor
m2,a1,actor
m3,a1,actor
m4,a2,actress
m5,a1,actor
m7,a1,actor
m8,a3,actor
"""

FILM_GENRE = """movie_id,genre
m1,Drama
m1,Comedy
m2,Drama
m3,Action
m4,Horror
m5,Drama
m6,Western
m8,Comedy
"""

FILM_RATING = """movie_id,avg_rating,total_votes,median_rating
m1,8.0,100,8
m2,6.5,50,7
m3,5.3,10,5
m5,9.9,1000,10
m6,4.0,5,4
m7,3.0,7,3
m8,6.5,60,6
"""

FILES = {
    "film": FILM,
    "person": PERSON,
    "film_director": FILM_DIRECTOR,
    "film_role": FILM_ROLE,
    "film_genre": FILM_GENRE,
    "film_rating": FILM_RATING,
}


def write_catalogue(folder: str, **changes: str) -> str:
    """Write the six CSV inputs under ``folder``; ``changes`` replace or extend files.

    A change whose text starts with a header line replaces the file; any other
    text is appended to it.
    """
    os.makedirs(folder, exist_ok=True)
    for name, text in FILES.items():
        extra = changes.get(name)
        if extra is not None:
            text = extra if extra.startswith(text.splitlines()[0]) else text + extra
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    return folder


def catalogue(spark, folder: str, **changes: str) -> Inputs:
    """The delivered golden inputs (raw CSV text), with optional changes."""
    return read_inputs(spark, write_catalogue(folder, **changes), CSV)
