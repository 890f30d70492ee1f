import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows, to_records, run_sql, to_sorted_tuples
from tests.llm.corpus import documents, prose
from tickframe.llm.license_markup import TemplateAutomaton, tokenize_words
from tickframe.llm.licenses import scan_licenses
from tickframe.llm.queries import LICENSE_NAMES_SQL, license_findings

# The copyright holder in this notice is fictional.
BSD_NOTICE = """
 * Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
 * following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
 *    disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
 *    following disclaimer in the documentation and/or other materials provided with the distribution.
 * -  Neither the name of Quill & Marrow, Ltd. nor the names of its contributors may be used to endorse or promote
 *    products derived from this software without specific prior written permission.
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
 * INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
 * DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
 * SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
 * SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
 * WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
 * OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
MIT_TERMS = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""


@settings(deadline=None, max_examples=300)
@given(st.text("abcd", max_size=14))
def test_automaton_matches_equivalent_regex(letters):
    markup = """
        <<beginOptional>>a <<beginOptional>>b<<endOptional>><<endOptional>> c <<var;name="any";words="1,2">>
        <<var;match="a|b d">>"""
    pattern = re.compile("(ab?)?c.{1,2}(a|bd)")
    spans = [
        (start, end)
        for end in range(15)
        for start in range(end)
        if pattern.fullmatch(letters, start, end)
    ]
    longest_spans = {
        end: start for start, end in reversed(spans) if end <= len(letters)
    }
    matches = TemplateAutomaton([markup]).find(
        tokenize_words(" ".join(letters).encode())
    )
    assert {end: start for _, start, end in matches} == longest_spans


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<other>>",
        '<<var;words="1,2">>',
    ],
)
def test_rejects_malformed_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton([markup])


def test_replaceable_text_may_vary_but_required_text_must_match(spark):
    texts = [
        BSD_NOTICE,
        BSD_NOTICE.replace("are permitted", "are not permitted"),
        "Licensed under CC BY-NC-SA 4.0.",
    ]
    rows = sorted(
        to_records(scan_licenses(documents(spark, enumerate(texts)))),
        key=lambda row: row["doc_id"],
    )
    assert [
        ([match["label"] for match in row["matches"]], row["score"]) for row in rows
    ] == [
        (["bsd-3-clause"], 1.0),
        ([], 0.0),
        (["cc-by-nc-sa"], 0.8),
    ]


def test_full_score_requires_complete_unmodified_terms(spark):
    # The modified and truncated licenses are synthetic.
    texts = [
        MIT_TERMS,
        MIT_TERMS.replace(
            "THE SOFTWARE IS",
            "The Software shall be used for Good, not Evil. THE SOFTWARE IS",
        ),
        MIT_TERMS.replace("shall be included", "need not be included"),
        BSD_NOTICE.partition("THIS SOFTWARE IS")[0],
        BSD_NOTICE.replace(
            "THIS SOFTWARE IS", "4. It may not be sold. THIS SOFTWARE IS"
        ),
        re.sub('"(.*?)"', r"“\1”", MIT_TERMS),
    ]
    scanned_df = scan_licenses(documents(spark, enumerate(texts)))
    assert to_sorted_tuples(
        scanned_df.selectExpr("doc_id", "matches.label", "matches.kind", "score")
    ) == [
        (0, ["mit"], ["terms"], 1.0),
        (1, ["mit"], ["opening"], 0.7),
        (2, ["mit"], ["opening"], 0.7),
        (3, ["bsd-3-clause"], ["opening"], 0.7),
        (4, ["bsd-3-clause"], ["opening"], 0.7),
        (5, ["mit"], ["terms"], 1.0),
    ]


def test_scans_edge_case_rows_fully_and_independently(spark):
    long_text = prose(2, 200_000) + " MIT_LICENSE"
    rows = [
        (1, None),
        (2, ""),
        (3, "mit\u00a0license MİT license"),
        (None, long_text),
        *[(4, "Apache\n(license)")] * 2,
    ]
    scanned_df = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "n_words", "matches.start", "score"
    )
    assert to_sorted_tuples(scanned_df) == [
        (None, 200_002, [200_000], 0.5),
        (1, 0, [], 0),
        (2, 0, [], 0),
        (3, 3, [], 0),
        *[(4, 2, [0], 0.5)] * 2,
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_license_name_findings_match_reference_sql(spark, sample_dir):
    findings_df = license_findings(spark, sample_dir)
    assert_same_rows(
        findings_df.drop("labels", "score"), run_sql(LICENSE_NAMES_SQL, sample_dir)
    )
