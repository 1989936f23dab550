"""Licence detection by ordered signature rules.

Several hundred patterns are matched against the words of a text (lower-cased, punctuation
dropped). Most are built from the names below and a few forms of statement;
others are sentences of the licence texts and notices, which often do not name
their licence. A pattern runs only if its keyword occurs in the text. Where
detections overlap, one that lies inside another of the same or a higher
priority is suppressed, so "GNU Lesser General Public License" is not also
reported as the General Public License; of two equal spans the higher priority
wins, then the earlier rule.

A missing or empty text has no words and no labels. Repeated rows are scanned
one by one.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.common import bind, free_name, lower_ascii, spaced_words, table
from linewise.operators.columns import with_computed_once

#: Phrases whose places are counted, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: label, keywords of which one must occur in the text, pattern of the licence's name or short identifier in words.
LICENCES = (
    ("mit", "mit|expat", "mit|expat"),
    ("mit-0", "mit", "mit 0|mit no attribution"),
    ("x11", "x11", "x11"),
    ("isc", "isc|internet systems", "isc|internet systems consortium"),
    ("apache-1", "apache", r"apache(?: software)?(?: license)?(?: version| v)? ?1(?: [01])?"),
    ("apache-2", "apache", r"apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("bsd-0", "bsd|0bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("bsd-2", "bsd|freebsd", "bsd 2 clause|2 clause bsd|simplified bsd|freebsd"),
    ("bsd-3", "bsd", "bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd"),
    ("bsd-4", "bsd", "bsd 4 clause|4 clause bsd|original bsd"),
    ("gpl-1", "gpl|general public", r"(?:gnu )?(?:gpl|general public license)(?: version| v)? ?1(?: 0)?"),
    ("gpl-2", "gpl|general public", r"(?:gnu )?(?:gpl|general public license)(?: version| v)? ?2(?: 0)?|gplv2"),
    ("gpl-3", "gpl|general public", r"(?:gnu )?(?:gpl|general public license)(?: version| v)? ?3(?: 0)?|gplv3"),
    ("lgpl-2", "lgpl|lesser general|library general", r"(?:gnu )?(?:lgpl|(?:lesser|library) general public license)(?: version| v)? ?2(?: [01])?|lgplv2"),
    ("lgpl-3", "lgpl|lesser general", r"(?:gnu )?(?:lgpl|lesser general public license)(?: version| v)? ?3(?: 0)?|lgplv3"),
    ("agpl-3", "agpl|affero", r"(?:gnu )?(?:agpl|affero general public license)(?: version| v)? ?3(?: 0)?|agplv3"),
    ("gfdl", "gfdl|free documentation", r"(?:gnu )?(?:gfdl|free documentation license)(?: version| v)?(?: 1(?: [123])?)?"),
    ("mpl-1", "mpl|mozilla", r"(?:mpl|mozilla public license)(?: version| v)? ?1(?: [01])?"),
    ("mpl-2", "mpl|mozilla", r"(?:mpl|mozilla public license)(?: version| v)? ?2(?: 0)?"),
    ("epl-1", "epl|eclipse", r"(?:epl|eclipse public license)(?: version| v)? ?1(?: 0)?"),
    ("epl-2", "epl|eclipse", r"(?:epl|eclipse public license)(?: version| v)? ?2(?: 0)?"),
    ("cpl-1", "common public", r"common public license(?: version| v)?(?: 1(?: 0)?)?"),
    ("cddl-1", "cddl|common development", r"(?:cddl|common development and distribution license)(?: version| v)?(?: 1(?: [01])?)?"),
    ("eupl-1", "eupl|european union", r"(?:eupl|european union public licen[cs]e)(?: version| v)?(?: 1(?: [012])?)?"),
    ("osl-3", "osl|open software", r"(?:osl|open software license)(?: version| v)?(?: 3(?: 0)?)?"),
    ("afl-3", "academic free", r"academic free license(?: version| v)?(?: 3(?: 0)?)?"),
    ("artistic-1", "artistic", r"artistic(?: license)?(?: version| v)? ?1(?: 0)?"),
    ("artistic-2", "artistic", r"artistic(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("bsl-1", "bsl|boost", r"(?:bsl|boost software license)(?: version| v)?(?: 1(?: 0)?)?"),
    ("busl-1", "business source", r"business source license(?: version| v)?(?: 1(?: 1)?)?"),
    ("sspl-1", "server side", r"server side public license(?: version| v)?(?: 1)?"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("postgresql", "postgresql", "postgresql license"),
    ("python-2", "python", r"python(?: software foundation)? license(?: version| v)?(?: 2(?: 0)?)?"),
    ("ruby", "ruby", "ruby license"),
    ("php-3", "php", r"php license(?: version| v)?(?: 3(?: 0[01]?)?)?"),
    ("openssl", "openssl", "openssl license"),
    ("ofl-1", "sil open", r"sil open font license(?: version| v)?(?: 1(?: [01])?)?"),
    ("ms-pl", "microsoft public|ms pl", "microsoft public license|ms pl"),
    ("ms-rl", "microsoft reciprocal|ms rl", "microsoft reciprocal license|ms rl"),
    ("cc0", "cc0|creative commons", r"cc0(?: 1 0)?|creative commons zero"),
    ("cc-by", "cc by|creative commons", r"cc by(?: [1234] [05])?|creative commons attribution(?: [1234] [05])?"),
    ("cc-by-sa", "cc by|creative commons", r"cc by sa(?: [1234] [05])?|creative commons attribution share ?alike(?: [1234] [05])?"),
    ("cc-by-nd", "cc by|creative commons", r"cc by nd(?: [1234] [05])?|creative commons attribution no ?deriv(?:atives|s)(?: [1234] [05])?"),
    ("cc-by-nc", "cc by|creative commons", r"cc by nc(?: [1234] [05])?|creative commons attribution non ?commercial(?: [1234] [05])?"),
    ("cc-by-nc-sa", "cc by|creative commons", r"cc by nc sa(?: [1234] [05])?|creative commons attribution non ?commercial share ?alike(?: [1234] [05])?"),
    ("cc-by-nc-nd", "cc by|creative commons", r"cc by nc nd(?: [1234] [05])?|creative commons attribution non ?commercial no ?deriv(?:atives|s)(?: [1234] [05])?"),
    ("odbl-1", "odbl|open database", r"(?:odbl|open database license)(?: version| v)?(?: 1(?: 0)?)?"),
    ("pddl-1", "public domain", r"public domain dedication and license(?: version| v)?(?: 1(?: 0)?)?"),
    ("openrail", "rail|openrail", r"(?:open|creativeml open) ?rail(?: m)?"),
)

#: Forms of statement: priority (1 is strongest), confidence, and the pattern around the name.
STATEMENTS = (
    (1, 1.0, r"spdx license identifier (?:{name})(?: only| or later)?"),
    (
        1,
        0.95,
        r"(?:licensed|released|distributed|published|available|provided|made available)(?: to you)? under"
        r"(?: the)?(?: terms of)?(?: the)?(?: gnu)? (?:{name})(?: licen[sc]e)?(?: version \d+(?: \d+)?)?",
    ),
    (2, 0.85, r"(?:licen[sc]e|licensed|copying)(?: is| as| the| under| gnu)* (?:{name})"),
    (2, 0.8, r"(?:under|subject to|terms of|covered by|governed by)(?: the| terms| of| gnu)* (?:{name})(?: licen[sc]e)?"),
    (2, 0.75, r"(?:{name}) licen[sc]ed?"),
)
#: Names long enough to mean the licence wherever they stand.
NAMED = (3, 0.5, r"(?:{name})")

#: Up to so many words between two marks of one licence text.
GAP = r"(?: [^ ]++){0,%d}?"
BSD_GRANT = "redistribution and use in source and binary forms"
MIT_GRANT = "permission is hereby granted free of charge to any person obtaining a copy"
ISC_GRANT = r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"
PUBLISHED = r"general public license as published by the free software foundation(?: either)? version"
#: label, priority, words of which one must occur in the text, pattern of a sentence that marks the licence. Texts that
#: begin alike are told apart by a later mark: the longer match suppresses the shorter, and of equal ones the first counts.
SENTENCES = (
    ("mit-0", 1, "permission is hereby granted", f"{MIT_GRANT}{GAP % 70} furnished to do so the software is provided as is"),
    ("ofl-1", 1, "permission is hereby granted", f"{MIT_GRANT} of the font software"),
    ("bsl-1", 1, "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("mit", 1, "permission is hereby granted", MIT_GRANT),
    ("x11", 1, "except as contained in this notice", "except as contained in this notice the name of the x consortium shall not be used in advertising"),
    ("bsd-0", 1, "permission to use copy", f"{ISC_GRANT} the software is provided as is"),
    ("isc", 1, "permission to use copy", ISC_GRANT),
    (
        "postgresql", 1, "permission to use copy",
        "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted",
    ),
    ("openssl", 1, "redistribution and use", f"{BSD_GRANT}{GAP % 200} the names openssl toolkit and openssl project must not be used to endorse"),
    ("php-3", 1, "redistribution and use", f"{BSD_GRANT}{GAP % 200} the name php must not be used to endorse"),
    ("apache-1", 1, "redistribution and use", f"{BSD_GRANT}{GAP % 200} the names{GAP % 5} apache software foundation must not be used to endorse"),
    (
        "bsd-4", 1, "redistribution and use",
        f"{BSD_GRANT}{GAP % 150} all advertising materials mentioning features or use of this software must display{GAP % 60} may be used to endorse or promote products",
    ),
    ("bsd-3", 1, "redistribution and use", f"{BSD_GRANT}{GAP % 150} (?:neither )?the names? of{GAP % 30} may(?: not)? be used to endorse or promote products"),
    ("bsd-2", 1, "redistribution and use", BSD_GRANT),
    ("zlib", 1, "permission is granted to anyone", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("apache-2", 1, "unless required by applicable law", "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"),
    ("apache-2", 1, "each contributor hereby grants", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("gpl-1", 1, "general public", rf"(?:gnu )?{PUBLISHED} 1"),
    ("gpl-2", 1, "general public", rf"(?:gnu )?{PUBLISHED} 2"),
    ("gpl-3", 1, "general public", rf"(?:gnu )?{PUBLISHED} 3"),
    ("lgpl-2", 1, "lesser general|library general", rf"(?:gnu )?(?:lesser|library) {PUBLISHED} 2(?: 1)?"),
    ("lgpl-3", 1, "lesser general", rf"(?:gnu )?lesser {PUBLISHED} 3"),
    ("agpl-3", 1, "affero", rf"(?:gnu )?affero {PUBLISHED} 3"),
    ("gpl-2", 2, "the licenses for most software", "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license is intended"),
    ("gpl-3", 2, "the licenses for most software", f"the licenses for most software and other practical works{GAP % 20} by contrast the gnu general public license is intended"),
    ("lgpl-2", 2, "the licenses for most software", "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public licenses are intended"),
    ("agpl-3", 2, "your modified version must", "your modified version must prominently offer all users interacting with it remotely through a computer network"),
    ("gfdl", 2, "the purpose of this license", "the purpose of this license is to make a manual textbook or other functional and useful document free in the sense of freedom"),
    ("mpl-2", 2, "covered software is provided", "covered software is provided under this license on an as is basis"),
    ("sspl-1", 2, "if you make the functionality", "if you make the functionality of the program or a modified version available to third parties as a service"),
    ("artistic-1", 2, "the intent of this document", "the intent of this document is to state the conditions under which a package may be copied"),
    ("artistic-2", 2, "this license establishes", "this license establishes the terms under which a given free software package may be copied"),
    ("python-2", 2, "psf hereby grants", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("unlicense", 1, "this is free and unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", 1, "you just do what", "you just do what the fuck you want to"),
    ("cc0", 2, "affirmer hereby overtly", "affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("apache-1", 1, "this product includes software", "this product includes software developed by the apache (?:software foundation|group)"),
    ("openssl", 1, "this product includes software", "this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("php-3", 1, "this product includes php", "this product includes php software freely available from"),
    ("apache-2", 2, "you may not use", "you may not use this file except in compliance with the license"),
    ("apache-2", 2, "derivative works thereof", f"derivative works thereof{GAP % 30} you must cause any modified files to carry prominent notices stating that you changed the files"),
    ("apache-2", 2, "notwithstanding the above", "notwithstanding the above nothing herein shall supersede or modify the terms of any separate license agreement you may have executed with licensor"),
    ("mpl-2", 1, "this source code form", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2", 2, "incompatible with secondary licenses", "this source code form is incompatible with secondary licenses as defined by the mozilla public license v 2 0"),
    ("mpl-1", 1, "the contents of this", "the contents of this file are subject to the mozilla public license version 1 [01]"),
    ("cddl-1", 1, "the contents of this", "the contents of this file are subject to the terms of(?: either)?(?: the)? common development and distribution license"),
    ("epl-1", 1, "this program and the", f"this program and the accompanying materials are made available under the terms of the eclipse public license v1 0{GAP % 2}"),
    ("epl-2", 1, "this program and the", "this program and the accompanying materials are made available under the terms of the eclipse public license(?: v)? 2 0"),
    ("epl-1", 2, "the accompanying program is", "the accompanying program is provided under the terms of this eclipse public license"),
    ("cpl-1", 2, "the accompanying program is", "the accompanying program is provided under the terms of this common public license"),
    ("gpl-2", 2, "you may copy and", f"you may copy and distribute the program or a work based on it under section 2 in object code or executable form{GAP % 10}"),
    ("gpl-2", 2, "activities other than copying", "activities other than copying distribution and modification are not covered by this license they are outside its scope the act of running the program is not restricted"),
    ("gpl-3", 2, "you may convey verbatim", "you may convey verbatim copies of the program s source code as you receive it in any medium"),
    ("gpl-3", 2, "a covered work means", "a covered work means either the unmodified program or a work based on the program"),
    ("gpl-3", 2, "no covered work shall", "no covered work shall be deemed part of an effective technological measure"),
    ("lgpl-2", 2, "a program that contains", "a program that contains no derivative of any portion of the library but is designed to work with the library by being compiled or linked with it"),
    ("lgpl-2", 2, "this license agreement applies", "this license agreement applies to any software library or other program which contains a notice"),
    ("lgpl-3", 2, "this version of the", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("agpl-3", 2, "the gnu affero general", "the gnu affero general public license is a free copyleft license for software and other kinds of works specifically designed to ensure cooperation"),
    ("gfdl", 1, "permission is granted to copy", f"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license{GAP % 2}"),
    ("gfdl", 2, "a transparent copy of", "a transparent copy of the document means a machine readable copy represented in a format whose specification is available to the general public"),
    ("osl-3", 1, "licensed under the open", "licensed under the open software license version 3 0"),
    ("afl-3", 1, "licensed under the academic", "licensed under the academic free license version 3 0"),
    ("eupl-1", 1, "licensed under the eupl", "licensed under the eupl"),
    ("eupl-1", 2, "the european union public", "the european union public licen[cs]e applies to the work"),
    ("bsl-1", 1, "distributed under the boost", "distributed under the boost software license version 1 0"),
    ("bsl-1", 2, "the copyright notices in", "the copyright notices in the software and this entire statement including the above license grant this restriction and the following disclaimer must be included in all copies"),
    ("busl-1", 2, "the licensor hereby grants", "the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work"),
    ("busl-1", 2, "effective on the change", "effective on the change date or the fourth anniversary of the first publicly available distribution"),
    ("zlib", 2, "the origin of this", "the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("zlib", 2, "altered source versions must", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("mit", 2, "the above copyright notice", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("x11", 2, "x window system is", "x window system is a trademark of(?: the)? (?:x consortium|the open group)"),
    ("isc", 2, "the author disclaims all", "the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness"),
    ("bsd-3", 2, "neither the name of", f"neither the name of{GAP % 20} nor the names of(?: its| their)? contributors may be used to endorse or promote products derived from this software"),
    ("bsd-4", 2, "all advertising materials mentioning", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("bsd-2", 2, "redistributions in binary form", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation"),
    ("ms-pl", 2, "if you bring a", "if you bring a patent claim against any contributor over patents that you claim are infringed by the software"),
    ("ms-rl", 2, "reciprocal grants for any", "reciprocal grants for any file you distribute that contains code from the software"),
    ("python-2", 2, "this license agreement is between", "this license agreement is between the python software foundation"),
    ("ruby", 2, "you may make and give", f"you may make and give away verbatim copies of the source form of the software without restriction{GAP % 20}"),
    ("artistic-1", 2, "you may apply bug fixes", "you may apply bug fixes portability fixes and other modifications derived from the public domain or from the copyright holder"),
    ("unlicense", 2, "anyone is free to copy", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("unlicense", 2, "in jurisdictions that recognize", "in jurisdictions that recognize copyright laws the author or authors of this software dedicate any and all copyright interest in the software to the public domain"),
    ("wtfpl", 2, "everyone is permitted to copy", "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed"),
    ("cc0", 1, "to the extent possible", f"to the extent possible under law{GAP % 12} has waived all copyright and related or neighboring rights to"),
    ("cc0", 2, "no copyright the person", "no copyright the person who associated a work with this deed has dedicated the work to the public domain"),
    ("cc-by", 1, "this work is licensed", "this work is licensed under a creative commons attribution [1234] [05] (?:international|unported|generic)"),
    ("cc-by-sa", 1, "this work is licensed", "this work is licensed under a creative commons attribution share ?alike [1234] [05]"),
    ("cc-by-nc", 1, "this work is licensed", "this work is licensed under a creative commons attribution non ?commercial [1234] [05]"),
    ("cc-by-nd", 1, "this work is licensed", "this work is licensed under a creative commons attribution no ?deriv(?:atives|s) [1234] [05]"),
    ("cc-by-nc-sa", 1, "this work is licensed", "this work is licensed under a creative commons attribution non ?commercial share ?alike [1234] [05]"),
    ("cc-by-nc-nd", 1, "this work is licensed", "this work is licensed under a creative commons attribution non ?commercial no ?deriv(?:atives|s) [1234] [05]"),
    ("odbl-1", 1, "is made available under", f"is made available under the open database license{GAP % 2}"),
    ("odbl-1", 2, "any rights in individual", "any rights in individual contents of the database are licensed under the database contents license"),
    ("pddl-1", 1, "is made available under", "is made available under the public domain dedication and license"),
    ("ofl-1", 1, "this font software is", "this font software is licensed under the sil open font license"),
    ("ofl-1", 2, "the goals of the", "the goals of the open font license ofl are to stimulate worldwide development of collaborative font projects"),
    ("openrail", 2, "you agree not to use", f"you agree not to use the model or derivatives of the model{GAP % 40}"),
    ("postgresql", 2, "in no event shall the", f"in no event shall the university of california be liable to any party for direct indirect special incidental or consequential damages{GAP % 2}"),
    ("sspl-1", 2, "service source code means", "service source code means the corresponding source for the program or the modified version"),
)


def signature_rules() -> list[dict]:
    """The rules of each licence, in order of the strength of the statement.

    ``rule`` numbers all rules: sentences of licence texts come first, then the
    strongest form of statement; within a form the order of the licences holds.
    """
    rules = [
        {
            "label": label,
            "keywords": keyword.split("|"),
            "signatures": [{"rule": place - len(SENTENCES), "priority": priority, "confidence": 0.9, "pattern": f" {sentence}(?= )"}],
        }
        for place, (label, priority, keyword, sentence) in enumerate(SENTENCES)
    ]
    for place, (label, keyword, name) in enumerate(LICENCES):
        forms = list(STATEMENTS)
        if "license" in name or name.startswith(("cc", "wtfpl", "unlicense")):
            forms.append(NAMED)
        signatures = [
            {"rule": n * len(LICENCES) + place, "priority": priority, "confidence": confidence, "pattern": f" {form.format(name=name)}(?= )"}
            for n, (priority, confidence, form) in enumerate(forms)
        ]
        rules.append({"label": label, "keywords": keyword.split("|"), "signatures": signatures})
    return rules


def gate(rules: list[dict]) -> str:
    """Pattern of a keyword as a whole word or before a version, in group 1; without one of them no rule can match.

    It starts with a plain space and tells the keywords apart by their first
    letter, so that most words are left after two characters. A keyword may begin
    inside another one, but none may continue another.
    """
    by_letter: dict[str, list[str]] = {}
    for keyword in sorted({k for r in rules for k in r["keywords"]}):
        by_letter.setdefault(keyword[0], []).append(keyword[1:])
    return f" (?=({'|'.join(f'{letter}(?:{'|'.join(rest)})' for letter, rest in by_letter.items())})(?:v?[0-9]+)? )"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


RULE_TYPE = (
    "array<struct<label:string,keywords:array<string>,"
    "signatures:array<struct<rule:int,priority:int,confidence:double,pattern:string>>>>"
)


def detections(words: Column, keywords: Column, rules: list[dict] | None = None) -> Column:
    """Every match of every rule: array of (start, length, priority, rule, label, confidence), positions in words.

    ``words`` is lower-cased text from ``spaced_words``, ``keywords`` an array of those that occur in it.
    """
    table_ = F.from_json(F.lit(json.dumps(rules or signature_rules())), RULE_TYPE)

    def places(label: Column, rule: Column) -> Column:
        found = F.struct(
            F.split(words, rule["pattern"], -1).alias("between"), F.regexp_extract_all(words, rule["pattern"], F.lit(0)).alias("match")
        )

        def walk(f: Column) -> Column:
            start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))

            def step(acc: Column, i: Column) -> Column:
                begin = acc["at"] + _spaces(F.get(f["between"], i))
                end = begin + _spaces(F.get(f["match"], i))
                return F.struct(
                    end.alias("at"), F.array_append(acc["spans"], F.struct(begin.alias("start"), end.alias("stop"))).alias("spans")
                )

            order = F.when(F.size(f["match"]) > 0, F.sequence(F.lit(0), F.greatest(F.size(f["match"]) - 1, F.lit(0)))).otherwise(
                F.array().cast("array<int>")
            )
            return F.aggregate(order, start, step, lambda acc: acc["spans"])

        return F.transform(
            bind(found, walk),
            lambda s: F.struct(
                s["start"].alias("start"),
                (-s["stop"]).alias("minus_stop"),
                rule["priority"].alias("priority"),
                rule["rule"].alias("rule"),
                label.alias("label"),
                rule["confidence"].alias("confidence"),
            ),
        )

    likely = F.filter(table_, lambda r: F.arrays_overlap(r["keywords"], keywords))
    return F.flatten(
        F.transform(likely, lambda r: F.flatten(F.transform(r["signatures"], lambda rule: places(r["label"], rule))))
    )


def resolve(found: Column) -> Column:
    """The detections that no other one suppresses: struct of distinct ``labels`` and best ``confidence``.

    One sweep over the detections by start, longest first. The furthest end
    seen so far is kept for each priority: a detection that does not reach
    beyond it lies inside an earlier one.
    """
    reach = [f"reach_{p}" for p in (1, 2, 3)]
    state = F.struct(
        *[F.lit(-1).alias(r) for r in reach], F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("confidence")
    )

    def step(acc: Column, d: Column) -> Column:
        stop = -d["minus_stop"]
        inside = F.lit(False)
        for p, r in enumerate(reach, 1):
            inside = inside | ((d["priority"] >= p) & (stop <= acc[r]))
        ends = [
            F.when(~inside & (d["priority"] == p), F.greatest(acc[r], stop)).otherwise(acc[r]).alias(r) for p, r in enumerate(reach, 1)
        ]
        return F.struct(
            *ends,
            F.when(inside, acc["labels"]).otherwise(F.array_union(acc["labels"], F.array(d["label"]))).alias("labels"),
            F.when(inside, acc["confidence"]).otherwise(F.greatest(acc["confidence"], d["confidence"])).alias("confidence"),
        )

    return F.aggregate(
        F.sort_array(found), state, step, lambda acc: F.struct(acc["labels"].alias("labels"), acc["confidence"].alias("confidence"))
    )


def scan_licences(df: DataFrame, text: str = "text") -> DataFrame:
    """The columns of ``df`` plus a struct column ``licences`` (under a free name).

    Its fields: ``n_words``; ``n_phrases``, ``first_word`` and ``last_word``,
    the number of places of ``PHRASES`` and their outermost starts, in words
    from 0; ``phrase_labels``; ``labels``, which adds those of the rules; and
    ``confidence`` from 0 to 1.
    """
    words, keys, low, out = (free_name(df, n) for n in ("_scan_words", "_scan_keys", "_scan_low", "licences"))
    step = with_computed_once(df, **{words: spaced_words(F.col(text))})
    found = F.regexp_extract_all(words, F.lit(f"(?i){gate(signature_rules())}"), F.lit(1))
    step = with_computed_once(step, **{keys: F.array_distinct(F.transform(found, lower_ascii))})
    # Only texts with a keyword are lower-cased and matched any further; every phrase holds one, too.
    step = with_computed_once(step, **{low: F.when(F.size(keys) > 0, lower_ascii(F.col(words)))})
    w = F.col(low)
    phrase = f"(?:{'|'.join(f' {p}' for p in PHRASES)})(?= )"
    n_phrases = F.coalesce(F.regexp_count(w, F.lit(phrase)), F.lit(0))
    first = _spaces(F.regexp_extract(w, f"(?s)^(.*?){phrase}", 1))
    last = _spaces(F.regexp_extract(w, f"(?s)^(.*){phrase}", 1))
    phrase_labels = F.filter(
        F.array(*[F.when(F.contains(w, F.lit(f" {p} ")), F.lit(label)) for p, label in PHRASES.items()]), lambda x: x.isNotNull()
    )
    ruled = F.when(w.isNotNull(), resolve(detections(w, F.col(keys))))
    seen = free_name(df, "_scan_seen")
    step = with_computed_once(step, **{seen: F.struct(n_phrases.alias("n"), phrase_labels.alias("labels"), ruled.alias("ruled"))})
    s = F.col(seen)
    some = s["n"] > 0
    labels = F.array_union(s["labels"], F.coalesce(s["ruled"]["labels"], F.array().cast("array<string>")))
    return step.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.struct(
            (_spaces(F.col(words)) - 1).cast("long").alias("n_words"),
            s["n"].cast("long").alias("n_phrases"),
            F.when(some, first).cast("long").alias("first_word"),
            F.when(some, last).cast("long").alias("last_word"),
            F.sort_array(s["labels"]).alias("phrase_labels"),
            F.sort_array(labels).alias("labels"),
            F.greatest(F.coalesce(s["ruled"]["confidence"], F.lit(0.0)), F.when(some, 0.9).otherwise(0.0)).alias("confidence"),
        ).alias(out),
    )


def document_licences_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    found = scan_licences(table(spark, data_dir, "documents").select("doc_id", "text"))
    c = F.col("licences")
    return found.select(
        "doc_id",
        c["n_words"].alias("n_words"),
        c["n_phrases"].alias("n_base"),
        c["first_word"].alias("first_word"),
        c["last_word"].alias("last_word"),
        F.array_join(c["phrase_labels"], ",").alias("base_labels"),
        F.array_join(c["labels"], ",").alias("labels"),
        c["confidence"].alias("score"),
    )
