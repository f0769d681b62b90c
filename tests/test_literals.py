from tableprep.functions.literals import parse_profile_text


def test_reads_stored_profile():
    text = ("[{'feature': 'age', 'type': 'int', 'unique': 70, 'missing': '0.0000', "
            "'stats': [{'count': '100'}, {'mean': '38.2'}, {'stddev': None}, {'min': '1'}, {'max': '99'}, "
            "{'median': 37.0}], 'usage': ''}, {'feature': 'city', 'type': 'categorial', 'unique': 3, "
            "'missing': '1.0000', 'stats': [{'count': '99'}, {'mean': None}], 'usage': 'label'}]")
    got = parse_profile_text(text)
    assert got["ok"] is True and len(got["entries"]) == 2
    age, city = got["entries"]
    assert (age["count"], age["mean"], age["stddev"], age["median"], age["min"]) == (100, 38.2, None, 37.0, "1")
    assert city["usage"] == "label" and city["max"] is None


def test_cut_short_and_code_are_not_read():
    # made up for the test: a stored text cut short on purpose
    assert parse_profile_text("[{'feature': 'age', 'type'")["ok"] is False
    # made up for the test: an expression that would run code if evaluated
    assert parse_profile_text("__import__('os').getcwd()")["ok"] is False
    assert parse_profile_text(None)["ok"] is False
