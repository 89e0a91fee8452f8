"""Clients found by name: hand-made cases, and a comparison of every pair of names."""

import random

from regledger.operators.name_lookup import find_by_name, similar_names


def edits(a, b):
    """The fewest single-character edits between two words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("абв") for _ in range(rng.randrange(1, 13)))
    asked, listed = ({word() for _ in range(250)} for _ in range(2))
    table = lambda words: spark.createDataFrame([(w,) for w in [*words, "", None]], "name string")
    for most in (1, 2, 3):
        got = [tuple(r) for r in similar_names(table(asked), table(listed), most).collect()]
        assert sorted(got) == sorted((a, b, edits(a, b)) for a in asked for b in listed if edits(a, b) <= most)


def test_nearest_keys_by_name(spark):
    register = spark.createDataFrame(
        [
            ("1", 'ООО "Ромашка"'), ("2", "ооо ромашка"), ("2", "ООО РОМАШКА"), ("2", "ооо ромашки"), ("3", "ООО Рамашки"),
            ("4", " Иванов Иван"), ("", "ООО Ива"), (None, "ООО Ива"), ("5", None), ("6", "---"), ("7", "ООО Ивы 24"),
        ],
        "ogrn_num string, client_nm string",
    )
    clients = [("ООО Ромашка",), ("ООО Ромашка",), ("о.о.о. РОМАШКА!",), ("ООО Рамашка",), ("Иванов, Иван",), ("ИвановИва",), ("ИвановИ",), ("ООО Ивы",), ("...",), ("",), (None,)]
    got = find_by_name(spark.createDataFrame(clients, "client_nm string"), register)
    want = [("ООО Ромашка", "1", 0), ("ООО Ромашка", "2", 0), ("о.о.о. РОМАШКА!", "1", 0), ("о.о.о. РОМАШКА!", "2", 0)]
    want += [("ООО Рамашка", k, 1) for k in "123"] + [("Иванов, Иван", "4", 0), ("ИвановИва", "4", 1), ("ООО Ивы", "7", 2)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert find_by_name(got.limit(0), register).count() == 0 == find_by_name(got, register.limit(0)).count()
