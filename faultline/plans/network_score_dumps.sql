-- network_score_dumps: reference result in DuckDB SQL over the raw tables, registered as views by name.
WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY train_id, round_no, worker ORDER BY reported_at, snapshot_id) AS rk FROM param_snapshots) WHERE rk = 1), last AS (SELECT train_id, max(round_no) AS round_no FROM f GROUP BY 1), m AS (SELECT train_id, round_no, CAST(pos AS INTEGER) AS pos, sum(CASE WHEN rows_seen > 0 THEN rows_seen * p END) / NULLIF(sum(CASE WHEN rows_seen > 0 THEN rows_seen END), 0) AS value, count(*) FILTER (WHERE rows_seen > 0) AS workers, sum(rows_seen) AS rows FROM (SELECT train_id, round_no, rows_seen, unnest(params) AS p, unnest(range(len(params))) AS pos FROM (SELECT f.* FROM f JOIN last USING (train_id, round_no))) GROUP BY 1, 2, 3), nets AS (SELECT train_id, list(value ORDER BY pos) AS p FROM m GROUP BY 1), v AS (SELECT dump_id, x FROM (SELECT dump_id, (CASE WHEN features_text IS NULL THEN NULL WHEN regexp_matches(features_text, '^\((\d+),\[([^\]]*)\],\[([^\]]*)\]\)$') THEN list_transform(range(TRY_CAST(regexp_extract(features_text, '^\((\d+),\[([^\]]*)\],\[([^\]]*)\]\)$', 1) AS INTEGER)), lambda i: coalesce(((CASE WHEN regexp_extract(features_text, '^\((\d+),\[([^\]]*)\],\[([^\]]*)\]\)$', 3) = '' THEN CAST([] AS DOUBLE[]) ELSE list_transform(string_split(regexp_extract(features_text, '^\((\d+),\[([^\]]*)\],\[([^\]]*)\]\)$', 3), ','), lambda f: (CASE WHEN f = '' OR lower(trim(f)) = 'null' THEN NULL ELSE (CASE WHEN regexp_full_match(f, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(f) AS DOUBLE) END) END)) END))[list_position((CASE WHEN regexp_extract(features_text, '^\((\d+),\[([^\]]*)\],\[([^\]]*)\]\)$', 2) = '' THEN CAST([] AS INTEGER[]) ELSE list_transform(string_split(regexp_extract(features_text, '^\((\d+),\[([^\]]*)\],\[([^\]]*)\]\)$', 2), ','), lambda s: TRY_CAST(trim(s) AS INTEGER)) END), CAST(i AS INTEGER))], 0.0)) WHEN starts_with(trim(features_text), '[') AND ends_with(trim(features_text), ']') THEN (CASE WHEN replace(replace(trim(features_text), '[', ''), ']', '') = '' THEN CAST([] AS DOUBLE[]) ELSE list_transform(string_split(replace(replace(trim(features_text), '[', ''), ']', ''), ','), lambda f: (CASE WHEN f = '' OR lower(trim(f)) = 'null' THEN NULL ELSE (CASE WHEN regexp_full_match(f, '\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(f) AS DOUBLE) END) END)) END) END) AS x FROM vector_dumps) WHERE len(x) = 12 AND list_count(x) = 12) SELECT nets.train_id, v.dump_id, tanh(((((((nets.p[203] + tanh(((((((((((nets.p[191] + tanh(((((((((((((nets.p[121] + v.x[1] * nets.p[1]) + v.x[2] * nets.p[11]) + v.x[3] * nets.p[21]) + v.x[4] * nets.p[31]) + v.x[5] * nets.p[41]) + v.x[6] * nets.p[51]) + v.x[7] * nets.p[61]) + v.x[8] * nets.p[71]) + v.x[9] * nets.p[81]) + v.x[10] * nets.p[91]) + v.x[11] * nets.p[101]) + v.x[12] * nets.p[111])) * nets.p[131]) + tanh(((((((((((((nets.p[122] + v.x[1] * nets.p[2]) + v.x[2] * nets.p[12]) + v.x[3] * nets.p[22]) + v.x[4] * nets.p[32]) + v.x[5] * nets.p[42]) + v.x[6] * nets.p[52]) + v.x[7] * nets.p[62]) + v.x[8] * nets.p[72]) + v.x[9] * nets.p[82]) + v.x[10] * nets.p[92]) + v.x[11] * nets.p[102]) + v.x[12] * nets.p[112])) * nets.p[137]) + tanh(((((((((((((nets.p[123] + v.x[1] * nets.p[3]) + v.x[2] * nets.p[13]) + v.x[3] * nets.p[23]) + v.x[4] * nets.p[33]) + v.x[5] * nets.p[43]) + v.x[6] * nets.p[53]) + v.x[7] * nets.p[63]) + v.x[8] * nets.p[73]) + v.x[9] * nets.p[83]) + v.x[10] * nets.p[93]) + v.x[11] * nets.p[103]) + v.x[12] * nets.p[113])) * nets.p[143]) + tanh(((((((((((((nets.p[124] + v.x[1] * nets.p[4]) + v.x[2] * nets.p[14]) + v.x[3] * nets.p[24]) + v.x[4] * nets.p[34]) + v.x[5] * nets.p[44]) + v.x[6] * nets.p[54]) + v.x[7] * nets.p[64]) + v.x[8] * nets.p[74]) + v.x[9] * nets.p[84]) + v.x[10] * nets.p[94]) + v.x[11] * nets.p[104]) + v.x[12] * nets.p[114])) * nets.p[149]) + tanh(((((((((((((nets.p[125] + v.x[1] * nets.p[5]) + v.x[2] * nets.p[15]) + v.x[3] * nets.p[25]) + v.x[4] * nets.p[35]) + v.x[5] * nets.p[45]) + v.x[6] * nets.p[55]) + v.x[7] * nets.p[65]) + v.x[8] * nets.p[75]) + v.x[9] * nets.p[85]) + v.x[10] * nets.p[95]) + v.x[11] * nets.p[105]) + v.x[12] * nets.p[115])) * nets.p[155]) + tanh(((((((((((((nets.p[126] + v.x[1] * nets.p[6]) + v.x[2] * nets.p[16]) + v.x[3] * nets.p[26]) + v.x[4] * nets.p[36]) + v.x[5] * nets.p[46]) + v.x[6] * nets.p[56]) + v.x[7] * nets.p[66]) + v.x[8] * nets.p[76]) + v.x[9] * nets.p[86]) + v.x[10] * nets.p[96]) + v.x[11] * nets.p[106]) + v.x[12] * nets.p[116])) * nets.p[161]) + tanh(((((((((((((nets.p[127] + v.x[1] * nets.p[7]) + v.x[2] * nets.p[17]) + v.x[3] * nets.p[27]) + v.x[4] * nets.p[37]) + v.x[5] * nets.p[47]) + v.x[6] * nets.p[57]) + v.x[7] * nets.p[67]) + v.x[8] * nets.p[77]) + v.x[9] * nets.p[87]) + v.x[10] * nets.p[97]) + v.x[11] * nets.p[107]) + v.x[12] * nets.p[117])) * nets.p[167]) + tanh(((((((((((((nets.p[128] + v.x[1] * nets.p[8]) + v.x[2] * nets.p[18]) + v.x[3] * nets.p[28]) + v.x[4] * nets.p[38]) + v.x[5] * nets.p[48]) + v.x[6] * nets.p[58]) + v.x[7] * nets.p[68]) + v.x[8] * nets.p[78]) + v.x[9] * nets.p[88]) + v.x[10] * nets.p[98]) + v.x[11] * nets.p[108]) + v.x[12] * nets.p[118])) * nets.p[173]) + tanh(((((((((((((nets.p[129] + v.x[1] * nets.p[9]) + v.x[2] * nets.p[19]) + v.x[3] * nets.p[29]) + v.x[4] * nets.p[39]) + v.x[5] * nets.p[49]) + v.x[6] * nets.p[59]) + v.x[7] * nets.p[69]) + v.x[8] * nets.p[79]) + v.x[9] * nets.p[89]) + v.x[10] * nets.p[99]) + v.x[11] * nets.p[109]) + v.x[12] * nets.p[119])) * nets.p[179]) + tanh(((((((((((((nets.p[130] + v.x[1] * nets.p[10]) + v.x[2] * nets.p[20]) + v.x[3] * nets.p[30]) + v.x[4] * nets.p[40]) + v.x[5] * nets.p[50]) + v.x[6] * nets.p[60]) + v.x[7] * nets.p[70]) + v.x[8] * nets.p[80]) + v.x[9] * nets.p[90]) + v.x[10] * nets.p[100]) + v.x[11] * nets.p[110]) + v.x[12] * nets.p[120])) * nets.p[185])) * nets.p[197]) + tanh(((((((((((nets.p[192] + tanh(((((((((((((nets.p[121] + v.x[1] * nets.p[1]) + v.x[2] * nets.p[11]) + v.x[3] * nets.p[21]) + v.x[4] * nets.p[31]) + v.x[5] * nets.p[41]) + v.x[6] * nets.p[51]) + v.x[7] * nets.p[61]) + v.x[8] * nets.p[71]) + v.x[9] * nets.p[81]) + v.x[10] * nets.p[91]) + v.x[11] * nets.p[101]) + v.x[12] * nets.p[111])) * nets.p[132]) + tanh(((((((((((((nets.p[122] + v.x[1] * nets.p[2]) + v.x[2] * nets.p[12]) + v.x[3] * nets.p[22]) + v.x[4] * nets.p[32]) + v.x[5] * nets.p[42]) + v.x[6] * nets.p[52]) + v.x[7] * nets.p[62]) + v.x[8] * nets.p[72]) + v.x[9] * nets.p[82]) + v.x[10] * nets.p[92]) + v.x[11] * nets.p[102]) + v.x[12] * nets.p[112])) * nets.p[138]) + tanh(((((((((((((nets.p[123] + v.x[1] * nets.p[3]) + v.x[2] * nets.p[13]) + v.x[3] * nets.p[23]) + v.x[4] * nets.p[33]) + v.x[5] * nets.p[43]) + v.x[6] * nets.p[53]) + v.x[7] * nets.p[63]) + v.x[8] * nets.p[73]) + v.x[9] * nets.p[83]) + v.x[10] * nets.p[93]) + v.x[11] * nets.p[103]) + v.x[12] * nets.p[113])) * nets.p[144]) + tanh(((((((((((((nets.p[124] + v.x[1] * nets.p[4]) + v.x[2] * nets.p[14]) + v.x[3] * nets.p[24]) + v.x[4] * nets.p[34]) + v.x[5] * nets.p[44]) + v.x[6] * nets.p[54]) + v.x[7] * nets.p[64]) + v.x[8] * nets.p[74]) + v.x[9] * nets.p[84]) + v.x[10] * nets.p[94]) + v.x[11] * nets.p[104]) + v.x[12] * nets.p[114])) * nets.p[150]) + tanh(((((((((((((nets.p[125] + v.x[1] * nets.p[5]) + v.x[2] * nets.p[15]) + v.x[3] * nets.p[25]) + v.x[4] * nets.p[35]) + v.x[5] * nets.p[45]) + v.x[6] * nets.p[55]) + v.x[7] * nets.p[65]) + v.x[8] * nets.p[75]) + v.x[9] * nets.p[85]) + v.x[10] * nets.p[95]) + v.x[11] * nets.p[105]) + v.x[12] * nets.p[115])) * nets.p[156]) + tanh(((((((((((((nets.p[126] + v.x[1] * nets.p[6]) + v.x[2] * nets.p[16]) + v.x[3] * nets.p[26]) + v.x[4] * nets.p[36]) + v.x[5] * nets.p[46]) + v.x[6] * nets.p[56]) + v.x[7] * nets.p[66]) + v.x[8] * nets.p[76]) + v.x[9] * nets.p[86]) + v.x[10] * nets.p[96]) + v.x[11] * nets.p[106]) + v.x[12] * nets.p[116])) * nets.p[162]) + tanh(((((((((((((nets.p[127] + v.x[1] * nets.p[7]) + v.x[2] * nets.p[17]) + v.x[3] * nets.p[27]) + v.x[4] * nets.p[37]) + v.x[5] * nets.p[47]) + v.x[6] * nets.p[57]) + v.x[7] * nets.p[67]) + v.x[8] * nets.p[77]) + v.x[9] * nets.p[87]) + v.x[10] * nets.p[97]) + v.x[11] * nets.p[107]) + v.x[12] * nets.p[117])) * nets.p[168]) + tanh(((((((((((((nets.p[128] + v.x[1] * nets.p[8]) + v.x[2] * nets.p[18]) + v.x[3] * nets.p[28]) + v.x[4] * nets.p[38]) + v.x[5] * nets.p[48]) + v.x[6] * nets.p[58]) + v.x[7] * nets.p[68]) + v.x[8] * nets.p[78]) + v.x[9] * nets.p[88]) + v.x[10] * nets.p[98]) + v.x[11] * nets.p[108]) + v.x[12] * nets.p[118])) * nets.p[174]) + tanh(((((((((((((nets.p[129] + v.x[1] * nets.p[9]) + v.x[2] * nets.p[19]) + v.x[3] * nets.p[29]) + v.x[4] * nets.p[39]) + v.x[5] * nets.p[49]) + v.x[6] * nets.p[59]) + v.x[7] * nets.p[69]) + v.x[8] * nets.p[79]) + v.x[9] * nets.p[89]) + v.x[10] * nets.p[99]) + v.x[11] * nets.p[109]) + v.x[12] * nets.p[119])) * nets.p[180]) + tanh(((((((((((((nets.p[130] + v.x[1] * nets.p[10]) + v.x[2] * nets.p[20]) + v.x[3] * nets.p[30]) + v.x[4] * nets.p[40]) + v.x[5] * nets.p[50]) + v.x[6] * nets.p[60]) + v.x[7] * nets.p[70]) + v.x[8] * nets.p[80]) + v.x[9] * nets.p[90]) + v.x[10] * nets.p[100]) + v.x[11] * nets.p[110]) + v.x[12] * nets.p[120])) * nets.p[186])) * nets.p[198]) + tanh(((((((((((nets.p[193] + tanh(((((((((((((nets.p[121] + v.x[1] * nets.p[1]) + v.x[2] * nets.p[11]) + v.x[3] * nets.p[21]) + v.x[4] * nets.p[31]) + v.x[5] * nets.p[41]) + v.x[6] * nets.p[51]) + v.x[7] * nets.p[61]) + v.x[8] * nets.p[71]) + v.x[9] * nets.p[81]) + v.x[10] * nets.p[91]) + v.x[11] * nets.p[101]) + v.x[12] * nets.p[111])) * nets.p[133]) + tanh(((((((((((((nets.p[122] + v.x[1] * nets.p[2]) + v.x[2] * nets.p[12]) + v.x[3] * nets.p[22]) + v.x[4] * nets.p[32]) + v.x[5] * nets.p[42]) + v.x[6] * nets.p[52]) + v.x[7] * nets.p[62]) + v.x[8] * nets.p[72]) + v.x[9] * nets.p[82]) + v.x[10] * nets.p[92]) + v.x[11] * nets.p[102]) + v.x[12] * nets.p[112])) * nets.p[139]) + tanh(((((((((((((nets.p[123] + v.x[1] * nets.p[3]) + v.x[2] * nets.p[13]) + v.x[3] * nets.p[23]) + v.x[4] * nets.p[33]) + v.x[5] * nets.p[43]) + v.x[6] * nets.p[53]) + v.x[7] * nets.p[63]) + v.x[8] * nets.p[73]) + v.x[9] * nets.p[83]) + v.x[10] * nets.p[93]) + v.x[11] * nets.p[103]) + v.x[12] * nets.p[113])) * nets.p[145]) + tanh(((((((((((((nets.p[124] + v.x[1] * nets.p[4]) + v.x[2] * nets.p[14]) + v.x[3] * nets.p[24]) + v.x[4] * nets.p[34]) + v.x[5] * nets.p[44]) + v.x[6] * nets.p[54]) + v.x[7] * nets.p[64]) + v.x[8] * nets.p[74]) + v.x[9] * nets.p[84]) + v.x[10] * nets.p[94]) + v.x[11] * nets.p[104]) + v.x[12] * nets.p[114])) * nets.p[151]) + tanh(((((((((((((nets.p[125] + v.x[1] * nets.p[5]) + v.x[2] * nets.p[15]) + v.x[3] * nets.p[25]) + v.x[4] * nets.p[35]) + v.x[5] * nets.p[45]) + v.x[6] * nets.p[55]) + v.x[7] * nets.p[65]) + v.x[8] * nets.p[75]) + v.x[9] * nets.p[85]) + v.x[10] * nets.p[95]) + v.x[11] * nets.p[105]) + v.x[12] * nets.p[115])) * nets.p[157]) + tanh(((((((((((((nets.p[126] + v.x[1] * nets.p[6]) + v.x[2] * nets.p[16]) + v.x[3] * nets.p[26]) + v.x[4] * nets.p[36]) + v.x[5] * nets.p[46]) + v.x[6] * nets.p[56]) + v.x[7] * nets.p[66]) + v.x[8] * nets.p[76]) + v.x[9] * nets.p[86]) + v.x[10] * nets.p[96]) + v.x[11] * nets.p[106]) + v.x[12] * nets.p[116])) * nets.p[163]) + tanh(((((((((((((nets.p[127] + v.x[1] * nets.p[7]) + v.x[2] * nets.p[17]) + v.x[3] * nets.p[27]) + v.x[4] * nets.p[37]) + v.x[5] * nets.p[47]) + v.x[6] * nets.p[57]) + v.x[7] * nets.p[67]) + v.x[8] * nets.p[77]) + v.x[9] * nets.p[87]) + v.x[10] * nets.p[97]) + v.x[11] * nets.p[107]) + v.x[12] * nets.p[117])) * nets.p[169]) + tanh(((((((((((((nets.p[128] + v.x[1] * nets.p[8]) + v.x[2] * nets.p[18]) + v.x[3] * nets.p[28]) + v.x[4] * nets.p[38]) + v.x[5] * nets.p[48]) + v.x[6] * nets.p[58]) + v.x[7] * nets.p[68]) + v.x[8] * nets.p[78]) + v.x[9] * nets.p[88]) + v.x[10] * nets.p[98]) + v.x[11] * nets.p[108]) + v.x[12] * nets.p[118])) * nets.p[175]) + tanh(((((((((((((nets.p[129] + v.x[1] * nets.p[9]) + v.x[2] * nets.p[19]) + v.x[3] * nets.p[29]) + v.x[4] * nets.p[39]) + v.x[5] * nets.p[49]) + v.x[6] * nets.p[59]) + v.x[7] * nets.p[69]) + v.x[8] * nets.p[79]) + v.x[9] * nets.p[89]) + v.x[10] * nets.p[99]) + v.x[11] * nets.p[109]) + v.x[12] * nets.p[119])) * nets.p[181]) + tanh(((((((((((((nets.p[130] + v.x[1] * nets.p[10]) + v.x[2] * nets.p[20]) + v.x[3] * nets.p[30]) + v.x[4] * nets.p[40]) + v.x[5] * nets.p[50]) + v.x[6] * nets.p[60]) + v.x[7] * nets.p[70]) + v.x[8] * nets.p[80]) + v.x[9] * nets.p[90]) + v.x[10] * nets.p[100]) + v.x[11] * nets.p[110]) + v.x[12] * nets.p[120])) * nets.p[187])) * nets.p[199]) + tanh(((((((((((nets.p[194] + tanh(((((((((((((nets.p[121] + v.x[1] * nets.p[1]) + v.x[2] * nets.p[11]) + v.x[3] * nets.p[21]) + v.x[4] * nets.p[31]) + v.x[5] * nets.p[41]) + v.x[6] * nets.p[51]) + v.x[7] * nets.p[61]) + v.x[8] * nets.p[71]) + v.x[9] * nets.p[81]) + v.x[10] * nets.p[91]) + v.x[11] * nets.p[101]) + v.x[12] * nets.p[111])) * nets.p[134]) + tanh(((((((((((((nets.p[122] + v.x[1] * nets.p[2]) + v.x[2] * nets.p[12]) + v.x[3] * nets.p[22]) + v.x[4] * nets.p[32]) + v.x[5] * nets.p[42]) + v.x[6] * nets.p[52]) + v.x[7] * nets.p[62]) + v.x[8] * nets.p[72]) + v.x[9] * nets.p[82]) + v.x[10] * nets.p[92]) + v.x[11] * nets.p[102]) + v.x[12] * nets.p[112])) * nets.p[140]) + tanh(((((((((((((nets.p[123] + v.x[1] * nets.p[3]) + v.x[2] * nets.p[13]) + v.x[3] * nets.p[23]) + v.x[4] * nets.p[33]) + v.x[5] * nets.p[43]) + v.x[6] * nets.p[53]) + v.x[7] * nets.p[63]) + v.x[8] * nets.p[73]) + v.x[9] * nets.p[83]) + v.x[10] * nets.p[93]) + v.x[11] * nets.p[103]) + v.x[12] * nets.p[113])) * nets.p[146]) + tanh(((((((((((((nets.p[124] + v.x[1] * nets.p[4]) + v.x[2] * nets.p[14]) + v.x[3] * nets.p[24]) + v.x[4] * nets.p[34]) + v.x[5] * nets.p[44]) + v.x[6] * nets.p[54]) + v.x[7] * nets.p[64]) + v.x[8] * nets.p[74]) + v.x[9] * nets.p[84]) + v.x[10] * nets.p[94]) + v.x[11] * nets.p[104]) + v.x[12] * nets.p[114])) * nets.p[152]) + tanh(((((((((((((nets.p[125] + v.x[1] * nets.p[5]) + v.x[2] * nets.p[15]) + v.x[3] * nets.p[25]) + v.x[4] * nets.p[35]) + v.x[5] * nets.p[45]) + v.x[6] * nets.p[55]) + v.x[7] * nets.p[65]) + v.x[8] * nets.p[75]) + v.x[9] * nets.p[85]) + v.x[10] * nets.p[95]) + v.x[11] * nets.p[105]) + v.x[12] * nets.p[115])) * nets.p[158]) + tanh(((((((((((((nets.p[126] + v.x[1] * nets.p[6]) + v.x[2] * nets.p[16]) + v.x[3] * nets.p[26]) + v.x[4] * nets.p[36]) + v.x[5] * nets.p[46]) + v.x[6] * nets.p[56]) + v.x[7] * nets.p[66]) + v.x[8] * nets.p[76]) + v.x[9] * nets.p[86]) + v.x[10] * nets.p[96]) + v.x[11] * nets.p[106]) + v.x[12] * nets.p[116])) * nets.p[164]) + tanh(((((((((((((nets.p[127] + v.x[1] * nets.p[7]) + v.x[2] * nets.p[17]) + v.x[3] * nets.p[27]) + v.x[4] * nets.p[37]) + v.x[5] * nets.p[47]) + v.x[6] * nets.p[57]) + v.x[7] * nets.p[67]) + v.x[8] * nets.p[77]) + v.x[9] * nets.p[87]) + v.x[10] * nets.p[97]) + v.x[11] * nets.p[107]) + v.x[12] * nets.p[117])) * nets.p[170]) + tanh(((((((((((((nets.p[128] + v.x[1] * nets.p[8]) + v.x[2] * nets.p[18]) + v.x[3] * nets.p[28]) + v.x[4] * nets.p[38]) + v.x[5] * nets.p[48]) + v.x[6] * nets.p[58]) + v.x[7] * nets.p[68]) + v.x[8] * nets.p[78]) + v.x[9] * nets.p[88]) + v.x[10] * nets.p[98]) + v.x[11] * nets.p[108]) + v.x[12] * nets.p[118])) * nets.p[176]) + tanh(((((((((((((nets.p[129] + v.x[1] * nets.p[9]) + v.x[2] * nets.p[19]) + v.x[3] * nets.p[29]) + v.x[4] * nets.p[39]) + v.x[5] * nets.p[49]) + v.x[6] * nets.p[59]) + v.x[7] * nets.p[69]) + v.x[8] * nets.p[79]) + v.x[9] * nets.p[89]) + v.x[10] * nets.p[99]) + v.x[11] * nets.p[109]) + v.x[12] * nets.p[119])) * nets.p[182]) + tanh(((((((((((((nets.p[130] + v.x[1] * nets.p[10]) + v.x[2] * nets.p[20]) + v.x[3] * nets.p[30]) + v.x[4] * nets.p[40]) + v.x[5] * nets.p[50]) + v.x[6] * nets.p[60]) + v.x[7] * nets.p[70]) + v.x[8] * nets.p[80]) + v.x[9] * nets.p[90]) + v.x[10] * nets.p[100]) + v.x[11] * nets.p[110]) + v.x[12] * nets.p[120])) * nets.p[188])) * nets.p[200]) + tanh(((((((((((nets.p[195] + tanh(((((((((((((nets.p[121] + v.x[1] * nets.p[1]) + v.x[2] * nets.p[11]) + v.x[3] * nets.p[21]) + v.x[4] * nets.p[31]) + v.x[5] * nets.p[41]) + v.x[6] * nets.p[51]) + v.x[7] * nets.p[61]) + v.x[8] * nets.p[71]) + v.x[9] * nets.p[81]) + v.x[10] * nets.p[91]) + v.x[11] * nets.p[101]) + v.x[12] * nets.p[111])) * nets.p[135]) + tanh(((((((((((((nets.p[122] + v.x[1] * nets.p[2]) + v.x[2] * nets.p[12]) + v.x[3] * nets.p[22]) + v.x[4] * nets.p[32]) + v.x[5] * nets.p[42]) + v.x[6] * nets.p[52]) + v.x[7] * nets.p[62]) + v.x[8] * nets.p[72]) + v.x[9] * nets.p[82]) + v.x[10] * nets.p[92]) + v.x[11] * nets.p[102]) + v.x[12] * nets.p[112])) * nets.p[141]) + tanh(((((((((((((nets.p[123] + v.x[1] * nets.p[3]) + v.x[2] * nets.p[13]) + v.x[3] * nets.p[23]) + v.x[4] * nets.p[33]) + v.x[5] * nets.p[43]) + v.x[6] * nets.p[53]) + v.x[7] * nets.p[63]) + v.x[8] * nets.p[73]) + v.x[9] * nets.p[83]) + v.x[10] * nets.p[93]) + v.x[11] * nets.p[103]) + v.x[12] * nets.p[113])) * nets.p[147]) + tanh(((((((((((((nets.p[124] + v.x[1] * nets.p[4]) + v.x[2] * nets.p[14]) + v.x[3] * nets.p[24]) + v.x[4] * nets.p[34]) + v.x[5] * nets.p[44]) + v.x[6] * nets.p[54]) + v.x[7] * nets.p[64]) + v.x[8] * nets.p[74]) + v.x[9] * nets.p[84]) + v.x[10] * nets.p[94]) + v.x[11] * nets.p[104]) + v.x[12] * nets.p[114])) * nets.p[153]) + tanh(((((((((((((nets.p[125] + v.x[1] * nets.p[5]) + v.x[2] * nets.p[15]) + v.x[3] * nets.p[25]) + v.x[4] * nets.p[35]) + v.x[5] * nets.p[45]) + v.x[6] * nets.p[55]) + v.x[7] * nets.p[65]) + v.x[8] * nets.p[75]) + v.x[9] * nets.p[85]) + v.x[10] * nets.p[95]) + v.x[11] * nets.p[105]) + v.x[12] * nets.p[115])) * nets.p[159]) + tanh(((((((((((((nets.p[126] + v.x[1] * nets.p[6]) + v.x[2] * nets.p[16]) + v.x[3] * nets.p[26]) + v.x[4] * nets.p[36]) + v.x[5] * nets.p[46]) + v.x[6] * nets.p[56]) + v.x[7] * nets.p[66]) + v.x[8] * nets.p[76]) + v.x[9] * nets.p[86]) + v.x[10] * nets.p[96]) + v.x[11] * nets.p[106]) + v.x[12] * nets.p[116])) * nets.p[165]) + tanh(((((((((((((nets.p[127] + v.x[1] * nets.p[7]) + v.x[2] * nets.p[17]) + v.x[3] * nets.p[27]) + v.x[4] * nets.p[37]) + v.x[5] * nets.p[47]) + v.x[6] * nets.p[57]) + v.x[7] * nets.p[67]) + v.x[8] * nets.p[77]) + v.x[9] * nets.p[87]) + v.x[10] * nets.p[97]) + v.x[11] * nets.p[107]) + v.x[12] * nets.p[117])) * nets.p[171]) + tanh(((((((((((((nets.p[128] + v.x[1] * nets.p[8]) + v.x[2] * nets.p[18]) + v.x[3] * nets.p[28]) + v.x[4] * nets.p[38]) + v.x[5] * nets.p[48]) + v.x[6] * nets.p[58]) + v.x[7] * nets.p[68]) + v.x[8] * nets.p[78]) + v.x[9] * nets.p[88]) + v.x[10] * nets.p[98]) + v.x[11] * nets.p[108]) + v.x[12] * nets.p[118])) * nets.p[177]) + tanh(((((((((((((nets.p[129] + v.x[1] * nets.p[9]) + v.x[2] * nets.p[19]) + v.x[3] * nets.p[29]) + v.x[4] * nets.p[39]) + v.x[5] * nets.p[49]) + v.x[6] * nets.p[59]) + v.x[7] * nets.p[69]) + v.x[8] * nets.p[79]) + v.x[9] * nets.p[89]) + v.x[10] * nets.p[99]) + v.x[11] * nets.p[109]) + v.x[12] * nets.p[119])) * nets.p[183]) + tanh(((((((((((((nets.p[130] + v.x[1] * nets.p[10]) + v.x[2] * nets.p[20]) + v.x[3] * nets.p[30]) + v.x[4] * nets.p[40]) + v.x[5] * nets.p[50]) + v.x[6] * nets.p[60]) + v.x[7] * nets.p[70]) + v.x[8] * nets.p[80]) + v.x[9] * nets.p[90]) + v.x[10] * nets.p[100]) + v.x[11] * nets.p[110]) + v.x[12] * nets.p[120])) * nets.p[189])) * nets.p[201]) + tanh(((((((((((nets.p[196] + tanh(((((((((((((nets.p[121] + v.x[1] * nets.p[1]) + v.x[2] * nets.p[11]) + v.x[3] * nets.p[21]) + v.x[4] * nets.p[31]) + v.x[5] * nets.p[41]) + v.x[6] * nets.p[51]) + v.x[7] * nets.p[61]) + v.x[8] * nets.p[71]) + v.x[9] * nets.p[81]) + v.x[10] * nets.p[91]) + v.x[11] * nets.p[101]) + v.x[12] * nets.p[111])) * nets.p[136]) + tanh(((((((((((((nets.p[122] + v.x[1] * nets.p[2]) + v.x[2] * nets.p[12]) + v.x[3] * nets.p[22]) + v.x[4] * nets.p[32]) + v.x[5] * nets.p[42]) + v.x[6] * nets.p[52]) + v.x[7] * nets.p[62]) + v.x[8] * nets.p[72]) + v.x[9] * nets.p[82]) + v.x[10] * nets.p[92]) + v.x[11] * nets.p[102]) + v.x[12] * nets.p[112])) * nets.p[142]) + tanh(((((((((((((nets.p[123] + v.x[1] * nets.p[3]) + v.x[2] * nets.p[13]) + v.x[3] * nets.p[23]) + v.x[4] * nets.p[33]) + v.x[5] * nets.p[43]) + v.x[6] * nets.p[53]) + v.x[7] * nets.p[63]) + v.x[8] * nets.p[73]) + v.x[9] * nets.p[83]) + v.x[10] * nets.p[93]) + v.x[11] * nets.p[103]) + v.x[12] * nets.p[113])) * nets.p[148]) + tanh(((((((((((((nets.p[124] + v.x[1] * nets.p[4]) + v.x[2] * nets.p[14]) + v.x[3] * nets.p[24]) + v.x[4] * nets.p[34]) + v.x[5] * nets.p[44]) + v.x[6] * nets.p[54]) + v.x[7] * nets.p[64]) + v.x[8] * nets.p[74]) + v.x[9] * nets.p[84]) + v.x[10] * nets.p[94]) + v.x[11] * nets.p[104]) + v.x[12] * nets.p[114])) * nets.p[154]) + tanh(((((((((((((nets.p[125] + v.x[1] * nets.p[5]) + v.x[2] * nets.p[15]) + v.x[3] * nets.p[25]) + v.x[4] * nets.p[35]) + v.x[5] * nets.p[45]) + v.x[6] * nets.p[55]) + v.x[7] * nets.p[65]) + v.x[8] * nets.p[75]) + v.x[9] * nets.p[85]) + v.x[10] * nets.p[95]) + v.x[11] * nets.p[105]) + v.x[12] * nets.p[115])) * nets.p[160]) + tanh(((((((((((((nets.p[126] + v.x[1] * nets.p[6]) + v.x[2] * nets.p[16]) + v.x[3] * nets.p[26]) + v.x[4] * nets.p[36]) + v.x[5] * nets.p[46]) + v.x[6] * nets.p[56]) + v.x[7] * nets.p[66]) + v.x[8] * nets.p[76]) + v.x[9] * nets.p[86]) + v.x[10] * nets.p[96]) + v.x[11] * nets.p[106]) + v.x[12] * nets.p[116])) * nets.p[166]) + tanh(((((((((((((nets.p[127] + v.x[1] * nets.p[7]) + v.x[2] * nets.p[17]) + v.x[3] * nets.p[27]) + v.x[4] * nets.p[37]) + v.x[5] * nets.p[47]) + v.x[6] * nets.p[57]) + v.x[7] * nets.p[67]) + v.x[8] * nets.p[77]) + v.x[9] * nets.p[87]) + v.x[10] * nets.p[97]) + v.x[11] * nets.p[107]) + v.x[12] * nets.p[117])) * nets.p[172]) + tanh(((((((((((((nets.p[128] + v.x[1] * nets.p[8]) + v.x[2] * nets.p[18]) + v.x[3] * nets.p[28]) + v.x[4] * nets.p[38]) + v.x[5] * nets.p[48]) + v.x[6] * nets.p[58]) + v.x[7] * nets.p[68]) + v.x[8] * nets.p[78]) + v.x[9] * nets.p[88]) + v.x[10] * nets.p[98]) + v.x[11] * nets.p[108]) + v.x[12] * nets.p[118])) * nets.p[178]) + tanh(((((((((((((nets.p[129] + v.x[1] * nets.p[9]) + v.x[2] * nets.p[19]) + v.x[3] * nets.p[29]) + v.x[4] * nets.p[39]) + v.x[5] * nets.p[49]) + v.x[6] * nets.p[59]) + v.x[7] * nets.p[69]) + v.x[8] * nets.p[79]) + v.x[9] * nets.p[89]) + v.x[10] * nets.p[99]) + v.x[11] * nets.p[109]) + v.x[12] * nets.p[119])) * nets.p[184]) + tanh(((((((((((((nets.p[130] + v.x[1] * nets.p[10]) + v.x[2] * nets.p[20]) + v.x[3] * nets.p[30]) + v.x[4] * nets.p[40]) + v.x[5] * nets.p[50]) + v.x[6] * nets.p[60]) + v.x[7] * nets.p[70]) + v.x[8] * nets.p[80]) + v.x[9] * nets.p[90]) + v.x[10] * nets.p[100]) + v.x[11] * nets.p[110]) + v.x[12] * nets.p[120])) * nets.p[190])) * nets.p[202])) AS output FROM nets, v;
