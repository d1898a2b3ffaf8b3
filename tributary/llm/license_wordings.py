"""Signatures of licences: their titles, and sentences that only they or their notices have.

Each is (label, keyword, expression) over a text's lower-case words, joined by
one space.  Every match of the expression contains the keyword.
"""

TITLES = [
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "zero clause", r"zero clause bsd( license)?"),
    ("afl", "academic free", r"academic free license( v(ersion)? ?\d \d)?"),
    ("all-rights-reserved", "reserved", r"all rights reserved"),
    ("apsl", "public source license", r"apple public source license"),
    ("artistic", "artistic", r"artistic license( \d \d)?"),
    ("beerware", "beer", r"beer ?ware license"),
    ("blueoak", "oak model license", r"blue oak model license"),
    ("boost", "boost", r"boost software license( version 1 0)?"),
    ("bsd", "bsd", r"(new |modified |simplified |revised )?bsd license"),
    ("bsd-2-clause", "clause", r"(bsd )?(2|two) clause( bsd)?( license)?"),
    ("bsd-3-clause", "clause", r"(bsd )?(3|three) clause( bsd)?( license)?"),
    ("bsd-4-clause", "clause", r"(bsd )?(4|four) clause( bsd)?( license)?"),
    ("busl", "source license", r"business source license( 1 1)?"),
    ("cc0", "cc0", r"cc0( 1 0)?( universal)?"),
    ("cddl", "common development", r"common development and distribution license"),
    ("cecill", "cecill", r"cecill( (b|c|2 0|2 1))?"),
    ("commons-clause", "commons clause", r"commons clause license condition"),
    ("copyright", "copyright", r"copyright (c )?\d{4}( \d{4})*"),
    ("cpal", "common public attribution", r"common public attribution license"),
    ("cpl", "common public license", r"common public license"),
    ("ecl", "educational community", r"educational community license"),
    ("efl", "eiffel", r"eiffel forum license"),
    ("elastic", "elastic", r"elastic license( 2 0)?"),
    ("eupl", "european union", r"european union public licen[cs]e"),
    ("eupl", "eupl", r"licensed under the eupl"),
    ("fair", "fair license", r"fair license"),
    ("ftl", "freetype", r"freetype (project )?license"),
    ("gfdl", "free documentation", r"(gnu )?free documentation license( version 1 [123])?"),
    ("hpnd", "permission notice and disclaimer", r"historical permission notice and disclaimer"),
    ("ibm-pl", "ibm", r"ibm public license"),
    ("isc", "isc", r"isc license"),
    ("json", "json", r"json license"),
    ("lppl", "latex", r"latex project public license"),
    ("mit-0", "no attribution", r"mit no attribution"),
    ("mit", "mit", r"mit license"),
    ("ms-pl", "microsoft public", r"microsoft public license"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal license"),
    ("mulan", "mulan", r"mulan (psl|permissive software license)( v ?2)?"),
    ("ncsa", "ncsa", r"(university of illinois )?ncsa open source license"),
    ("nosa", "nasa", r"nasa open source agreement"),
    ("npl", "netscape", r"netscape public license"),
    ("odbl", "open database", r"open (data commons open )?database license"),
    ("odc-by", "open data commons", r"open data commons attribution license"),
    ("ofl", "font license", r"(sil )?open font license( version 1 1)?"),
    ("openldap", "openldap", r"openldap public license"),
    ("openssl", "openssl", r"openssl license"),
    ("pddl", "public domain dedication", r"public domain dedication and license"),
    ("php", "php", r"php license( version \d \d+)?"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("proprietary", "proprietary", r"proprietary and confidential"),
    ("psf", "python", r"python software foundation license( version 2)?"),
    ("public-domain", "domain", r"(released|dedicated|placed) (in|in ?to|to) the public domain"),
    ("qpl", "q public license", r"q public license"),
    ("rpl", "reciprocal public", r"reciprocal public license"),
    ("ruby", "ruby", r"ruby license"),
    ("sspl", "side public license", r"server side public license"),
    ("unlicense", "unlicense", r"the unlicense|unlicense org"),
    ("upl", "universal permissive", r"universal permissive license"),
    ("vim", "vim", r"vim license"),
    ("w3c", "w3c", r"w3c software (notice and|and document) (notice and )?license"),
    ("wtfpl", "want to public license", r"do what the f\w+ you want to public license"),
    ("zlib", "zlib", r"zlib( libpng)? license"),
    ("zpl", "zope", r"zope public license"),
]

SENTENCES = [
    ("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("x11", "x consortium", r"the name of the x consortium shall not be used in advertising"),
    ("boost", "permission is hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("ofl", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("unicode", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of (the unicode )?data files"),
    ("json", "software shall be used for good", r"the software shall be used for good not evil"),
    ("isc", "permission to use", r"permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "permission to use", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("hpnd", "permission to use", r"permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted"),
    ("ntp", "permission to use", r"permission to use copy modify and distribute this software and its documentation for any purpose with or without fee is hereby granted"),
    ("postgresql", "permission to use", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("tcl", "hereby grant permission", r"the authors hereby grant permission to use copy modify distribute and license this software"),
    ("zlib", "permission is granted to anyone", r"permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-2-clause", "redistributions in binary form", r"redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution this software is provided"),
    ("bsd-3-clause", "endorse or promote", r"neither the names? of [^ ]+( [^ ]+){0,20} may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising materials mentioning", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment( [^ ]+){0,60} endorse or promote products derived from this software"),
    ("bsd-clear", "express or implied licenses to any party", r"no express or implied licenses to any party s patent rights are granted by this license"),
    ("openssl", "openssl toolkit", r"this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("apache-2.0", "apache org licenses", r"apache org licenses license 2 0"),
    ("apache-1.1", "apache software foundation must not", r"the names apache and apache software foundation must not be used to endorse"),
    ("mpl-2.0", "mozilla org mpl 2 0", r"mozilla org mpl 2 0"),
    ("mpl", "incompatible with secondary licenses", r"this source code form is incompatible with secondary licenses"),
    ("cddl", "cddl", r"subject to the terms of the cddl|cddl (v |version )?1 [01]"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("cc0", "neighboring rights", r"dedicated all copyright and related and neighboring rights to this (software|work) to the public domain"),
    ("cc0", "waiving all", r"dedicated the work to the public domain by waiving all"),
    ("cc0", "creativecommons org publicdomain", r"creativecommons org publicdomain zero 1 0"),
    ("beerware", "buy me a beer", r"you can buy me a beer in return"),
    ("perl", "perl", r"under the same terms as perl( itself| 5)?"),
    ("artistic-1.0", "verbatim copies of the source form", r"you may make and give away verbatim copies of the source form of the standard version of this package"),
    ("artistic-2.0", "license establishes", r"this license establishes the terms under which a given free software package may be copied"),
    ("sleepycat", "redistributions in any form", r"redistributions in any form must be accompanied by information on how to obtain complete source code"),
    ("ijg", "jpeg", r"this software is based in part on the work of the independent jpeg group"),
    ("libpng", "png", r"the png reference library is supplied as is"),
    ("ftl", "freetype", r"portions of this software are copyright( [^ ]+){0,6} the freetype project"),
    ("fsfap", "permitted in any medium", r"copying and distribution of this file with or without modification are permitted in any medium without royalty"),
    ("fsful", "configure script is free software", r"this configure script is free software the free software foundation gives unlimited permission"),
    ("gpl", "preamble the licenses for most software", r"preamble the licenses for most software are designed to take away your freedom"),
    ("gpl-3", "free copyleft license", r"the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("agpl-3", "free copyleft license", r"the gnu affero general public license is a free copyleft license for software and other kinds of works"),
    ("lppl", "latex", r"this work may be distributed and or modified under the conditions of the latex project public license"),
    ("mit", "spdx", r"spdx license identifier mit"),
    ("isc", "spdx", r"spdx license identifier isc"),
    ("zlib", "spdx", r"spdx license identifier zlib"),
    ("boost", "spdx", r"spdx license identifier bsl 1 0"),
    ("apache-2.0", "spdx", r"spdx license identifier apache 2 0"),
    ("mpl-2.0", "spdx", r"spdx license identifier mpl 2 0"),
    ("epl-2.0", "spdx", r"spdx license identifier epl 2 0"),
    ("unlicense", "spdx", r"spdx license identifier unlicense"),
]
