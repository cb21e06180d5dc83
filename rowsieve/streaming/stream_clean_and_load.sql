SELECT row_no, outcome FROM {{ judged_records }}
