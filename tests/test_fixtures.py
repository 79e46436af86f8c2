"""Hand-traced inputs and outputs of the three log kinds and their reports.

All inputs here are made up for the tests: header labels are invented except for the two
program-log markers.
"""

from __future__ import annotations

from dosetrail.plans import quality
from helpers import rows, zone_of

F1 = "\n".join([
    ";No;Date;Doser;Type;Text;User;;No;Date;Doser;Type;Text;User;",
    ";101;01.01.2017 06:00;1;Fault;Pressure high;op1;;102;01.01.2017 06:05;2;Warning;Barrel low;;",
    ";103;01.01.2017 07:00;1;Fault;Nozzle blocked;op2;;;;;;;;",
    ";No;Date;Doser;Type;Text;User;;No;Date;Doser;Type;Text;User;",
    ";;;;;;;;104;01.01.2017 08:00;2;Info;Reset;op1;",
    ";105;01.01.2017 09:00;1;Info;Start;op1;;106;01.01.2017 09:01;2;Info;Start;op1",
])

F2 = "\n".join([
    ";No;Date;Doser;Part;Parameter;Old;New;User;Comment;;No;Date;Doser;Part;Parameter;Old;New;User;Comment;",
    ";7;01.01.2017 06:10;1;Pump;Max pressure;180;185;op1;tuned;;8;01.01.2017 06:20;2;Nozzle;Temperature;35,5;36,0;op2;;",
    ";9;01.01.2017 07:10;1;Pump;Min pressure;20;25;op1;;;;;;;;;;;;",
])

SEAM_HDR = "Seam number;Status;Set;Act;MaxSet;MaxAct;MinSet;MinAct;"
F3 = "\n".join([
    "Program number;Set;Act;Status;Date;" + SEAM_HDR + SEAM_HDR + "Program number;Set;Act;Status;Date;" + SEAM_HDR,
    "10;5.0;5.1;OK;06:00;1;OK;2.0;2.1;90;88;10;12;2;OK;3.0;3.0;90;87;10;11;20;4.0;3.2;NOK;06:01;1;NOK;4.0;3.2;90;95;10;9;",
    "10;5.0;5.1;OK;06:00;;;;;;;;;;;;;;;;;;;;;;9;OK;1.0;1.0;90;80;10;10;",
    "",
    "11;2.0;2.0;OK;07:00;1;OK;2.0;2.0;90;85;10;13;",
])

TREE = {
    "2017-01-01/Line0001/BALogFile.txt": F1,
    "2017-01-01/Line0001/DosKonfigLog.txt": F2,
    "2017-01-01/Line0001/MasterPrgLog3.txt": F3,
    "2017-01-01/Line0001/notes.txt": "free text;",
    "2017-01-01/BALogFile.txt": F1,
    "2017-01-01/Line0001/old/BALogFile.txt": F1,
}


def test_malfunction_rows(spark):
    z = zone_of(spark, TREE)
    assert rows(z.malfunction_table()) == sorted([
        ("0001", "101", "01.01.2017 06:00", "1", "Fault", "Pressure high", "op1"),
        ("0001", "102", "01.01.2017 06:05", "2", "Warning", "Barrel low", ""),
        ("0001", "103", "01.01.2017 07:00", "1", "Fault", "Nozzle blocked", "op2"),
        ("0001", "104", "01.01.2017 08:00", "2", "Info", "Reset", "op1"),
        ("0001", "105", "01.01.2017 09:00", "1", "Info", "Start", "op1"),
    ])


def test_config_rows(spark):
    z = zone_of(spark, TREE)
    assert rows(z.config_change_table()) == sorted([
        ("0001", "7", "01.01.2017 06:10", "1", "Pump", "Max pressure", "180", "185", "op1", "tuned"),
        ("0001", "8", "01.01.2017 06:20", "2", "Nozzle", "Temperature", "35,5", "36,0", "op2", ""),
        ("0001", "9", "01.01.2017 07:10", "1", "Pump", "Min pressure", "20", "25", "op1", ""),
    ])


def test_seam_rows(spark):
    z = zone_of(spark, TREE)
    assert rows(z.seam_table()) == sorted([
        ("0001", "3", "10", "5.0", "5.1", "OK", "06:00", "1", "OK", "2.0", "2.1", "90", "88", "10", "12"),
        ("0001", "3", "10", "5.0", "5.1", "OK", "06:00", "2", "OK", "3.0", "3.0", "90", "87", "10", "11"),
        ("0001", "3", "20", "4.0", "3.2", "NOK", "06:01", "1", "NOK", "4.0", "3.2", "90", "95", "10", "9"),
        ("0001", "3", "11", "2.0", "2.0", "OK", "07:00", "1", "OK", "2.0", "2.0", "90", "85", "10", "13"),
    ])


def test_program_layout(spark):
    z = zone_of(spark, TREE)
    got = rows(quality.program_seam_layouts(z))
    assert got == [("2017-01-01/Line0001/MasterPrgLog3.txt", 0, 21, [5, 13]),
                   ("2017-01-01/Line0001/MasterPrgLog3.txt", 21, 33, [26])]


def test_reports(spark):
    z = zone_of(spark, TREE)
    assert [r.value for r in quality.malfunction_gap_report(z).collect()] == [
        "Number of Malfunction details missing:\t2\n\n"
    ]
    assert [r.value for r in quality.config_gap_report(z).collect()] == [
        "Number of Doser configuration details missing:\t1\n\n"
    ]
    seam = sorted((r.section, r.value) for r in quality.seam_quality_report(z).collect())
    assert seam == [
        (0, "Program Details:::\t10;5.0;5.1;OK;06:00\t:::---2\tempty seams detected"),
        (0, "Program Details:::\t11;2.0;2.0;OK;07:00\t:::---1\tempty seams detected"),
        (1, "Number of Empty Programs:\t4"),
    ]


def test_routing_and_skips(spark):
    z = zone_of(spark, TREE)
    skipped = dict((r.path, r.reason) for r in quality.unrouted_files(z).collect())
    assert skipped == {
        "2017-01-01/Line0001/notes.txt": "no_kind",
        "2017-01-01/BALogFile.txt": "depth",
        "2017-01-01/Line0001/old/BALogFile.txt": "depth",
    }


def test_edge_cases(spark):
    hdr7 = ";No;Date;Doser;Type;Text;User;"
    tree = {
        "2017-01-02/Line0002/BALogFile.txt": hdr7,  # header only
        "2017-01-02/Line0003/BALogFile.txt": hdr7 + "\n; ;;;;;;\nX1;d;2;t;x;u;;9;d;2;t;x;u;",
        "2017-01-02/Line0004/BALogFile.txt": ";No;Date;Doser;Type;Text;\n;1;d;1;t;x;",  # width 6
        "2017-01-02/Ln1/BALogFile.txt": hdr7 + "\n;1;d;1;t;x;u;",
        "2017-01-02/Line0005/MasterPrgLog.txt": "Program number;a;b;c;d;Seam number;s;s;s;s;s;s;s;\n1;2;3;OK;t;1;OK;1;1;1;1;1;1;",
        "2017-01-02/Line0005/MasterPrgLog12.a.txt": "Program number;a;b;c;d;Seam number;s;s;\n1;2;3;OK;t;1;OK;1;",
        "2017-01-02/Line0006/DosKonfigLog.txt": None,
    }
    z = zone_of(spark, tree)
    mal = rows(z.malfunction_table())
    # A block holding one space is not blank; a non-empty spacer is joined to the line number;
    # the six cells after the only complete block are a partial tail and are dropped.
    assert mal == [("0003", " ", "", "", "", "", ""), ("0003X1", "d", "2", "t", "x", "u", "")]
    summary = {r.path: r for r in quality.file_summary(z).collect()}
    assert summary["2017-01-02/Line0002/BALogFile.txt"].status == "loaded"
    assert summary["2017-01-02/Line0002/BALogFile.txt"].rows == 0
    assert summary["2017-01-02/Line0004/BALogFile.txt"].status == "malformed"
    assert summary["2017-01-02/Ln1/BALogFile.txt"].status == "malformed"
    assert summary["2017-01-02/Line0006/DosKonfigLog.txt"].status == "empty"
    routing = {r.path: r for r in z.routing.collect()}
    assert routing["2017-01-02/Line0005/MasterPrgLog.txt"].doser_number == ""
    assert routing["2017-01-02/Line0005/MasterPrgLog12.a.txt"].doser_number == "12"
    seams = rows(z.seam_table())
    assert len(seams) == 1 and seams[0][1] == ""
    rejects = [(r.reason, r.block_offset) for r in quality.malformed_record_quarantine(z).collect()]
    assert ("short_block", 5) in rejects and ("width", None) in rejects and ("line_folder", None) in rejects
