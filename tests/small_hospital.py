"""Synthetic CSV extracts, small enough to compute expected results by hand."""

from __future__ import annotations

import gzip
import re
from pathlib import Path

FILES = {
    "hosp/patients.csv.gz": """\
subject_id,gender,anchor_age,anchor_year,anchor_year_group,dod
1,F,18,2150,2014 - 2016,
2,M,70,2150,2017 - 2019,
3,F,55,2150,2014 - 2016,2150-03-04
4,M,17,2150,2014 - 2016,
""",
    "hosp/admissions.csv.gz": """\
subject_id,hadm_id,admittime,dischtime,deathtime,admission_type,admission_location,\
discharge_location,insurance,language,marital_status,race,hospital_expire_flag
1,10,2150-01-01 00:00:00,2150-01-05 12:00:00,,URGENT,ER,HOME,Private,English,SINGLE,ASIAN,0
2,20,2150-02-01 00:00:00,2150-02-11 00:00:00,,URGENT,ER,REHAB,Public,,MARRIED,WHITE,0
3,30,2150-03-01 00:00:00,2150-03-04 06:00:00,2150-03-04 06:00:00,ELECTIVE,CLINIC,DIED,Public,N/A,,OTHER,1
4,40,2150-04-01 00:00:00,2150-04-05 00:00:00,,URGENT,ER,HOME,Private,English,SINGLE,WHITE,0
1,50,2150-05-01 00:00:00,2150-05-05 00:00:00,,URGENT,ER,,Private,English,SINGLE,ASIAN,0
2,60,not-a-time,2150-06-05 00:00:00,,URGENT,ER,HOME,Public,,MARRIED,WHITE,0
2,70,2150-07-01 00:00:00,,,URGENT,ER,HOME,Public,,MARRIED,WHITE,0
9,90,2150-09-01 00:00:00,2150-09-05 00:00:00,,URGENT,ER,HOME,Public,English,SINGLE,OTHER,0
""",
    "icu/icustays.csv": """\
subject_id,hadm_id,stay_id,first_careunit,last_careunit,intime,outtime,los
1,10,100,MICU,MICU,2150-01-01 06:00:00,2150-01-03 06:00:00,2.0
1,10,100,CCU,CCU,2150-01-01 06:00:00,2150-01-03 06:00:00,2.0
2,20,200,MICU,SICU,2150-02-01 00:00:00,2150-02-02 12:00:00,1.5
2,20,201,SICU,SICU,2150-02-05 00:00:00,2150-02-08 00:00:00,3.0
2,20,202,SICU,SICU,2150-02-09 00:00:00,2150-02-10 00:00:00,1.0
3,30,300,CCU,CCU,2150-03-01 00:00:00,2150-03-03 12:00:00,2.5
4,40,400,MICU,MICU,2150-04-01 00:00:00,2150-04-03 00:00:00,2.0
1,50,500,MICU,MICU,2150-05-01 00:00:00,2150-05-03 00:00:00,2.0
2,60,600,MICU,MICU,2150-06-01 00:00:00,2150-06-03 00:00:00,2.0
2,70,700,MICU,MICU,2150-07-01 00:00:00,2150-07-03 00:00:00,2.0
9,90,900,MICU,MICU,2150-09-01 00:00:00,2150-09-03 00:00:00,2.0
""",
    "hosp/diagnoses_icd.csv": """\
subject_id,hadm_id,seq_num,icd_code,icd_version
1,10,1,r65.20,10
2,20,1,0389,9
2,20,2,0380,9
3,30,7,O85,10
4,40,1,A419,10
1,50,1,A419,10
2,60,1,I10,10
2,70,1,A419,10
9,90,1,A419,10
3,,1,A419,10
""",
    "hosp/d_icd_diagnoses.csv.gz": """\
icd_code,icd_version,long_title
A419,10,"Sepsis, unspecified organism"
O85,10,Puerperal SEPSIS
I10,10,Essential hypertension
""",
    "icu/d_items.csv": """\
itemid,label,param_type
1,Heart Rate,Numeric
2,hr,Numeric with tag
3,Glucose,Numeric
4,Temperature Site,Text
5,Temperature Celsius,Numeric
6,Temperature Fahrenheit,Numeric
7,Foley,Numeric
8,Respiratory Rate,Numeric
""",
    "hosp/d_labitems.csv.gz": """\
itemid,label
11,Lactate
12,Glucose
13,Creatinine
14,Platelet Count
15,
""",
    "icu/chartevents.csv.gz": """\
stay_id,charttime,itemid,valuenum
100,2150-01-01 05:59:59,1,999
100,2150-01-01 06:00:00,1,80
100,2150-01-01 12:00:00,1,90
100,2150-01-02 06:00:00,2,130
100,2150-01-02 06:00:01,1,999
100,not-a-time,1,999
100,2150-01-01 07:00:00,3,140
100,2150-01-01 07:00:00,4,1
100,2150-01-01 07:00:00,5,37
100,2150-01-01 08:00:00,6,99
200,2150-02-01 01:00:00,1,60
200,2150-02-01 02:00:00,1,NaN
200,2150-02-01 03:00:00,5,36
200,2150-02-01 04:00:00,6,98.6F
201,2150-02-05 01:00:00,1,70
400,2150-04-01 01:00:00,8,20
""",
    "icu/outputevents.csv": """\
stay_id,charttime,itemid,value
100,2150-01-01 08:00:00,7,100
100,2150-01-01 16:00:00,7,300
300,2150-03-01 08:00:00,7,50
""",
    "hosp/labevents.csv.gz": """\
hadm_id,charttime,itemid,valuenum
10,2150-01-01 07:00:00,11,2.0
20,2150-02-01 05:00:00,11,4.0
20,2150-02-03 05:00:00,11,99
20,2150-02-05 05:00:00,11,1.0
,2150-03-01 05:00:00,11,99
20,2150-02-01 05:00:00,12,110
20,2150-02-05 05:00:00,12,120
30,2150-03-01 05:00:00,12,130
30,2150-03-01 05:00:00,13,1.2
30,2150-03-01 05:00:00,14,250
""",
}


def write_extracts(root: Path, *edits: tuple[str, str, str]) -> str:
    """Write the extracts under `root`, applying each (file name substring, regex, replacement) edit."""
    for name, content in FILES.items():
        for name_substring, pattern, replacement in edits:
            if name_substring in name:
                content, count = re.subn(
                    pattern, replacement, content, flags=re.MULTILINE
                )
                assert count, f"{pattern} is not in {name}"
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            gzip.compress(content.encode())
            if path.suffix == ".gz"
            else content.encode()
        )
    return str(root)
