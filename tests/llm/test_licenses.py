from skein.llm.licenses import license_notices

SCHEMA = "doc_id long, text string, family string, paragraph string"

#: Notices worded otherwise than those the model is trained on.
UNSEEN = {
    "apache": "This file is licensed under the Apache License, Version 2.0!",
    "mit": "The code is released under the MIT License",
    "gpl": "It is licensed under the GNU General Public License, version 2",
    "bsd": "All of this was released under the BSD License.",
    "creative-commons": "The pictures are licensed under CC BY-NC 4.0",
    "unknown": "Licensed under the Wholly Invented Terms of 1999.",
}


def _found(spark, rows):
    df = spark.createDataFrame([(i, t, "clash", None) for i, t in rows], SCHEMA)
    return sorted((r.doc_id, r.paragraph, r.family) for r in license_notices(df).collect())


def test_notices_by_family(spark):
    rows = [(i, f"Some prose of the day.\n{text}\nand the rest") for i, text in enumerate(UNSEEN.values())]
    assert _found(spark, rows) == [(i, 1, family) for i, family in enumerate(UNSEEN)]


def test_prose_about_licences_is_none(spark):
    assert _found(spark, [
        (1, "She got her driving license in the spring and was free to go."),
        (2, "The version of the story that the public knows is under review."),
        (3, "to the of the in the " * 1000)]) == []


def test_odd_rows(spark):
    notice = "Released under the MIT License."
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, notice), (4, notice), (None, notice), (5, "word " * 200_000 + "\n" + notice)]
    df = spark.createDataFrame([(i, t, "", "") for i, t in rows], SCHEMA)
    assert sorted((r.doc_id or 0, r.paragraph) for r in license_notices(df).collect()) == [(0, 0), (4, 0), (4, 0), (5, 1)]
    assert license_notices(df.limit(0)).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def test_wrapped_notices(spark):
    boost = "Distributed under the Boost Software License, Version 1.0."
    texts = [MIT, GPL, MPL, boost]
    assert _found(spark, [(i, f"A title\n \n{text}\n\nSome prose of the day.") for i, text in enumerate(texts)]) == [
        (0, 2, "mit"), (1, 2, "gpl"), (2, 2, "unknown"), (3, 2, "unknown")]
