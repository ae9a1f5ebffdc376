with lane_el as (
  select s.file_path, s.RunId, li, s.ConversionResults[li] as c
  from stats_files s, unnest(generate_series(1, len(s.ConversionResults))) as t(li)
), sample_el as (
  select l.file_path, l.RunId, l.li, si, l.c.LaneNumber as Lane, l.c.DemuxResults[si] as d
  from lane_el l, unnest(generate_series(1, coalesce(len(l.c.DemuxResults), 0))) as t(si)
  where l.c is not null
), samples as (
  select file_path, RunId, li, si, Lane, d.SampleId as Sample_ID, d.SampleName as Sample_Name,
    d.IndexMetrics[1].IndexSequence as Index_seq, d.NumberReads as Num_reads,
    d.IndexMetrics[1].MismatchCounts['0'] as Perfect_barcode,
    d.IndexMetrics[1].MismatchCounts['1'] as One_mismatch, d.Yield as Yield,
    coalesce(list_sum(list_transform(d.ReadMetrics, lambda r: coalesce(r.YieldQ30, 0))), 0)::bigint as Yield_q30,
    coalesce(list_sum(list_transform(d.ReadMetrics, lambda r: coalesce(r.QualityScoreSum, 0))), 0)::bigint as Qual_score_sum
  from sample_el where d is not null
), folders as (
  select file_path, run_folder from stats_files
), unknown as (
  select run_folder, u.Lane as Lane, split_part(e.key, '+', 1) as u7,
    case when contains(e.key, '+') then substr(e.key, instr(e.key, '+') + 1) else '' end as u5, e.value as Reads
  from stats_files s, unnest(s.UnknownBarcodes) as t(u), unnest(map_entries(u.Barcodes)) as t2(e) where u is not null
  union all
  select run_folder, Lane, "index", coalesce(index2, ''), NumReads from (select distinct * from top_unknown_barcodes)
), barcodes as (
  select run_folder, Lane, u7, u5, coalesce(sum(Reads), 0)::bigint as Reads from unknown group by all
), listed as (
  select f.run_folder, s.Lane, split_part(Index_seq, '+', 1) as i7,
    case when contains(Index_seq, '+') then substr(Index_seq, instr(Index_seq, '+') + 1) else '' end as i5
  from samples s join folders f using (file_path) where Index_seq <> ''
  union
  select run_folder, Lane, split_part(IndexSequence, '-', 1),
    case when contains(IndexSequence, '-') then substr(IndexSequence, instr(IndexSequence, '-') + 1) else '' end
  from demux_stats where IndexSequence <> ''
), held as (
  select distinct s.RunId as Run, l.c.LaneNumber as Lane, s.run_folder, s.file_mtime from lane_el l join stats_files s using (file_path)
  where l.c.LaneNumber is not null
  union
  select distinct regexp_extract(run_folder, '^.*?/facility/seqdata/([^/]+)', 1), Lane, run_folder, file_mtime from demux_stats where Lane is not null
), index_reads as (
  select f.run_folder, s.Lane, s.Sample_ID, split_part(Index_seq, '+', 1) as i7,
    case when contains(Index_seq, '+') then substr(Index_seq, instr(Index_seq, '+') + 1) else '' end as i5, s.Num_reads as Reads
  from samples s join folders f using (file_path) where Index_seq <> ''
  union all
  select run_folder, Lane, SampleID, split_part(IndexSequence, '-', 1),
    case when contains(IndexSequence, '-') then substr(IndexSequence, instr(IndexSequence, '-') + 1) else '' end, NumReads
  from (select distinct * from demux_stats) where IndexSequence <> ''
), lost as (
  select run_folder, Lane, Sample_ID, i7, i5, reverse(translate(i7, 'ACGT', 'TGCA')) as r7, reverse(translate(i5, 'ACGT', 'TGCA')) as r5
  from index_reads group by run_folder, Lane, Sample_ID, i7, i5 having coalesce(sum(Reads), 0) <= 500
), chosen as (
  select l.*, u7, u5 from lost l join barcodes b on b.run_folder = l.run_folder and b.Lane = l.Lane and b.Reads > 500
    and ((u7 = i7 and u5 = r5) or (u7 = r7 and u5 = i5) or (u7 = r7 and u5 = r5) or (i5 <> '' and u7 = i5 and u5 = i7))
  where not exists (select 1 from listed x where x.run_folder = b.run_folder and x.Lane = b.Lane and x.i7 = u7 and x.i5 = u5)
  qualify row_number() over (partition by l.run_folder, l.Lane, l.Sample_ID, i7, i5 order by b.Reads desc,
    case when u7 = i7 and u5 = r5 then 1 when u7 = r7 and u5 = i5 then 2 when u7 = r7 and u5 = r5 then 3 else 4 end) = 1
), corrections as (
  select * from chosen qualify count(*) over (partition by run_folder, Lane, u7, u5) = 1
), single as (
  select run_folder from held group by run_folder having count(distinct Lane) = 1
), sheet_lines as (
  select sheet_path, run_folder, i as pos, trim(l, ' ' || chr(9) || chr(13) || chr(10) || chr(12)) as line
  from (select sheet_path, run_folder, unnest(string_split(content, chr(10))) as l,
               generate_subscripts(string_split(content, chr(10)), 1) as i from sample_sheets)
), sheet_marked as (
  select *, max(case when starts_with(line, '[') then pos end) over (partition by sheet_path order by pos rows between unbounded preceding and current row) as sec
  from sheet_lines
), sheet_secs as (
  select m.*, s.line as sec_line from sheet_marked m left join sheet_marked s on s.sheet_path = m.sheet_path and s.pos = m.sec
), sheet_cand as (
  select *, row_number() over (partition by sheet_path, sec order by pos) as k_in_sec
  from sheet_secs
  where line <> '' and not starts_with(line, '[')
    and (starts_with(sec_line, '[Data]') or starts_with(sec_line, '[data]') or starts_with(sec_line, '[BCLConvert_Data]'))
), sheet_rows_raw as (
  select r.sheet_path, r.run_folder, row_number() over (partition by r.sheet_path order by r.pos)::int as row_no, r.pos,
    string_split(h.line, ',') as h, string_split(r.line, ',') as f
  from sheet_cand r join sheet_cand h on h.sheet_path = r.sheet_path and h.sec = r.sec and h.k_in_sec = 1
  where r.k_in_sec > 1
), sheet_rows as (
  select sheet_path, run_folder, row_no, pos, list_position(h, 'index') as at7, list_position(h, 'index2') as at5,
  case when coalesce(list_position(h, 'Lane'), 0) > 0 then f[list_position(h, 'Lane')] end as "Lane",
  case when coalesce(list_position(h, 'Sample_ID'), 0) > 0 then f[list_position(h, 'Sample_ID')] end as "Sample_ID",
  case when coalesce(list_position(h, 'Sample_Name'), 0) > 0 then f[list_position(h, 'Sample_Name')] end as "Sample_Name",
  case when coalesce(list_position(h, 'Sample_Plate'), 0) > 0 then f[list_position(h, 'Sample_Plate')] end as "Sample_Plate",
  case when coalesce(list_position(h, 'Sample_Well'), 0) > 0 then f[list_position(h, 'Sample_Well')] end as "Sample_Well",
  case when coalesce(list_position(h, 'I7_Index_ID'), 0) > 0 then f[list_position(h, 'I7_Index_ID')] end as "I7_Index_ID",
  case when coalesce(list_position(h, 'index'), 0) > 0 then f[list_position(h, 'index')] end as "index",
  case when coalesce(list_position(h, 'I5_Index_ID'), 0) > 0 then f[list_position(h, 'I5_Index_ID')] end as "I5_Index_ID",
  case when coalesce(list_position(h, 'index2'), 0) > 0 then f[list_position(h, 'index2')] end as "index2",
  case when coalesce(list_position(h, 'Sample_Project'), 0) > 0 then f[list_position(h, 'Sample_Project')] end as "Sample_Project",
  case when coalesce(list_position(h, 'Description'), 0) > 0 then f[list_position(h, 'Description')] end as "Description",
  case when coalesce(list_position(h, 'Original_index'), 0) > 0 then f[list_position(h, 'Original_index')] end as "Original_index",
  case when coalesce(list_position(h, 'Original_Sample_ID'), 0) > 0 then f[list_position(h, 'Original_Sample_ID')] end as "Original_Sample_ID",
  case when coalesce(list_position(h, 'Original_Sample_Name'), 0) > 0 then f[list_position(h, 'Original_Sample_Name')] end as "Original_Sample_Name",
  list_contains(h, 'Lane') as has_lane, list_contains(h, 'index2') as has_index2
  from sheet_rows_raw
), changed as (
  select r.sheet_path, r.pos, at7, at5, c.i7, c.i5, u7, u5 from sheet_rows r
  join corrections c on c.run_folder = r.run_folder and c.Sample_ID = r.Sample_ID and c.i7 = r."index" and c.i5 = coalesce(r.index2, '')
  where r.Lane = c.Lane::varchar or (coalesce(r.Lane, '') = '' and r.run_folder in (select run_folder from single))
), raw_lines as (
  select sheet_path, run_folder, unnest(string_split(content, chr(10))) as l, generate_subscripts(string_split(content, chr(10)), 1) as pos from sample_sheets
), new_lines as (
  select r.sheet_path, r.run_folder, r.pos, c.pos is not null as is_changed, case when c.pos is null then l else
    array_to_string(list_transform(string_split(l, ','), lambda f, j: case
      when j = at7 then case when i7 = '' then u7 || f else replace(f, i7, u7) end
      when j = at5 then case when i5 = '' then u5 || f else replace(f, i5, u5) end else f end), ',') end as l
  from raw_lines r left join changed c on c.sheet_path = r.sheet_path and c.pos = r.pos
)
select sheet_path, any_value(run_folder) as run_folder, count(*) filter (where is_changed)::int as N_rows, string_agg(l, chr(10) order by pos) as content
from new_lines group by sheet_path having bool_or(is_changed)
