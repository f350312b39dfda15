"""Names typical of unwanted and of ordinary sites: the url classifier's default examples.

Words that both kinds of site use stand in both lists, so that alone they do
not decide.  The names are general ones, written by subject.
"""

from __future__ import annotations

BLOCKED_NAMES = """
    online-casino casino-bonus live-casino casino-royal-slots casino-jackpot mega-casino vegas-casino casino-spins
    poker-cash poker-bonus online-poker poker-chips-bonus slots-jackpot free-slots slots-online lucky-slots slots-bonus
    jackpot-winner jackpot-city mega-jackpot sports-betting betting-tips betting-odds live-betting online-betting
    bet-now best-bets sure-bets bet-online bets-bonus bet-win roulette-online roulette-win blackjack-online
    blackjack-bonus gambling-online gambling-bonus gambling-sites bookmaker-bonus bookmaker-odds lottery-winner
    win-lottery-prize baccarat-live baccarat-online bingo-bonus bingo-cash win-big-cash win-prizes win-free-phone
    buy-viagra viagra-online cheap-viagra generic-viagra cialis-online buy-cialis generic-cialis levitra-online
    levitra-cheap pharmacy-discount-pills online-pharmacy-no-prescription diet-pills weight-loss-pills buy-pills-online
    sleeping-pills-cheap enlargement-pills male-enlargement weight-loss-fast lose-weight-fast miracle-weight-loss
    miracle-cure miracle-diet buy-xanax xanax-online buy-tramadol tramadol-online steroids-shop buy-steroids
    buy-oxycontin oxycontin-cheap keto-gummies keto-slim-pills
    porn-tube free-porn porn-videos porn-stars hd-porn porn-hub-clips adult-video adult-dating adult-chat adult-tube
    adult-toys adult-cams adult-movies sex-cams live-sex sex-chat free-sex sex-videos sex-dating sex-shop xxx-free
    xxx-videos xxx-tube hot-xxx nude-pics nude-girls nude-cams nude-celebs naked-girls naked-teens escort-girls
    escorts-city escort-service escorts-vip hot-dating hot-girls hot-singles hot-milfs milf-tube milf-videos
    webcam-girls cam-girls sexy-girls sexy-cams sexy-singles erotic-stories erotic-massage erotic-video hentai-tube
    hentai-free fetish-tube fetish-cams hookup-tonight hookup-now hookup-dating strip-cams strippers-live
    amateur-porn amateur-sex lesbian-porn gay-porn anal-sex blowjob-clips blowjob-tube
    link-farm link-exchange-spam buy-backlinks backlinks-cheap backlinks-seo buy-followers followers-cheap
    instant-followers buy-likes likes-followers spam-mailer bulk-spam comment-spam spam-blast spam-bot seo-spam
    bulk-mailer bulk-email-blast click-bait clickbait-news clickbait-viral shocking-clickbait article-spinner
    content-spinner doorway-pages doorway-links traffic-bot traffic-exchange buy-traffic
    ad-server ad-network ad-click ad-tracker ads-server ads-network click-ads pop-ads popunder-ads popup-ads
    banner-ads mobile-ads native-ads ads-exchange adserver-cdn adserver-click adclick-server adclick-track
    track-pixel pixel-tracker pixel-tracking click-tracker click-tracking tracker-stats user-tracking ad-tracking
    doubleclick-ads popunder-network popup-server retargeting-pixel retargeting-ads affiliate-clicks affiliate-offers
    affiliate-cash telemetry-pixel
    free-money easy-money make-money-fast quick-money money-now get-rich-quick get-rich-now fast-cash cash-now
    instant-cash cash-advance payday-loans payday-cash payday-advance instant-loans bad-credit-loans loans-no-check
    crypto-giveaway crypto-doubler crypto-profit bitcoin-doubler bitcoin-giveaway bitcoin-profit forex-signals
    forex-profit forex-robot binary-options-profit double-your-bitcoin free-giveaway iphone-giveaway claim-prize
    claim-reward claim-your-prize free-gift-cards gift-card-generator free-robux robux-generator vbucks-generator
    investment-scam scam-offer scam-lottery ponzi-club ponzi-profit work-from-home-cash miracle-income
    passive-income-secret income-secret
    warez-crack warez-download free-warez crack-serial crack-download keygen-crack keygen-download keygen-free
    serial-keys cracked-software cracked-games cracked-apk nulled-scripts nulled-themes torrent-free torrent-movies
    torrents-download pirate-torrents pirate-movies pirate-streams free-movies-stream watch-movies-free-hd
    putlocker-movies putlocker-free
    malware-download malware-dropper malware-host trojan-download trojan-dropper ransomware-kit ransomware-pay
    botnet-control botnet-rent exploit-kit exploit-dropper keylogger-free keylogger-download spyware-install
    spyware-download virus-alert-call phishing-login phishing-kit phishing-page paypal-login-verify
    verify-account-login verify-wallet account-suspended-verify bank-login-verify wallet-verify-now
    hacked-accounts hacked-passwords stolen-cards carding-forum carding-shop fake-passport fake-id-cards fake-diploma
    buy-fake-documents
    replica-watches replica-bags replica-shoes replica-rolex fake-rolex rolex-cheap cheap-bags cheap-handbags-outlet
    cheap-jerseys jerseys-outlet knockoff-bags knockoff-shoes counterfeit-money counterfeit-bags
    fake-news-hoax hoax-stories hoax-viral essay-writing-cheap buy-essays essays-cheap
    casino poker slots jackpot roulette blackjack baccarat betting gambling bookmaker viagra cialis levitra xanax
    tramadol oxycontin steroids porn porno porno-tube xxx sex sexy nude naked escort escorts milf hentai erotic fetish
    hookup blowjob camgirls camgirls-live webcams-xxx strippers spam spam-links spam-network spam-list backlinks
    clickbait popunder popup adserver adclick adtracker adtracker-pixel retargeting payday ponzi scam giveaway doubler
    forex warez warez-games keygen cracked nulled torrent torrents putlocker malware malware-spread trojan ransomware
    botnet keylogger spyware phishing phishing-mail carding hacked replica knockoff counterfeit hoax robux vbucks
    content-farm click-farm troll-farm bot-farm like-farm-followers spam-comments spam-sender spam-traffic spam-leads
    ads-delivery ads-cdn ads-media ads-serving ads-manager ads-bidding ads-sync smart-ads text-ads video-ads push-ads
    track-clicks track-visitors track-users ad-delivery ad-bidding ad-sync ad-pixel adtracker-sync adserver-sync
    pixel-sync visitor-tracker visitor-tracking click-redirect redirect-ads popup-ads-network popunder-cash
    retargeting-sync banner-clicks affiliate-ads affiliate-tracker telemetry-tracker
    adult-content adult-films adult-stories adult-webcams adult-pics adult-entertainment adult-friends adult-games
    sex-stories sex-pics sex-tube sex-toys sex-clips naked-pics naked-celebs naked-cams nude-teens nude-videos
    porn-pics porn-clips porn-free escort-agency escort-vip escorts-agency erotic-pics erotic-cams erotic-chat
    fetish-videos hookup-sites hookup-girls webcam-sex webcam-strip webcams-adult strippers-cams singles-hookup
    betting-sites betting-bonus betting-online football-betting free-betting gambling-casino win-jackpot
    win-casino-bonus lottery-jackpot lottery-cash roulette-bonus baccarat-casino bets-online bets-live odds-bets
    diet-pills-cheap slim-pills keto-pills miracle-pills pills-shop pills-discount pharmacy-pills pharmacy-viagra
    no-prescription-pills no-prescription-viagra steroids-online steroids-cheap enlargement-cream xanax-cheap
    tramadol-cheap weight-loss-miracle
    loans-instant payday-loans-online payday-money bad-credit-cash instant-payday get-rich-bitcoin get-rich-crypto
    bitcoin-cash-giveaway crypto-scam forex-scam forex-money binary-options binary-options-robot ponzi-scheme
    claim-free-prize claim-bitcoin claim-giveaway free-prize free-iphone gift-card-free prize-giveaway
    make-money-online make-money-now easy-cash income-from-home millionaire-secret
    cracked-keys crack-keygen crack-warez nulled-software nulled-plugins pirate-software pirate-downloads
    torrent-download torrent-games torrents-free serial-crack serial-keygen putlocker-stream watch-movies-free
    malware-kit malware-loader spyware-loader trojan-loader ransomware-loader botnet-loader exploit-loader
    phishing-bank phishing-wallet verify-login verify-paypal verify-bank-login suspended-account unlock-account-verify
    carding-cards stolen-accounts stolen-passwords hacked-games hacked-wallets fake-documents fake-id fake-passports
    fake-watches fake-reviews replica-handbags replica-jerseys replica-outlet counterfeit-watches knockoff-watches
    buy-reviews buy-subscribers likes-cheap traffic-cheap clickbait-stories clickbait-ads hoax-news doorway-seo
    backlinks-free essays-online-cheap buy-essays-online
""".split()

ALLOWED_NAMES = """
    news-daily city-news world-news evening-news local-news morning-post daily-herald weekly-times press-agency
    public-radio radio-live live-news live-scores live-music video-news video-lectures video-archive music-video
    video-editing weather-report weather-live storm-track satellite-pictures traffic-report road-traffic
    science-journal science-daily physics-letters chemistry-notes biology-lab space-telescope nature-reserve
    nature-photos pixel-art camera-pixel research-institute medical-research cancer-research climate-data data-archive
    open-data open-library public-library library-catalog university-press university-courses college-courses
    school-books primary-school high-school student-union student-loans-office teacher-resources math-lessons
    language-course online-course free-course online-dictionary online-encyclopedia free-encyclopedia essay-collection
    essays-on-history adult-education adult-learning adult-literacy sex-education sex-differences-research
    history-museum local-history military-history naval-history pirate-history art-gallery art-history
    museum-shop music-review film-review film-festival movies-guide movies-archive book-review book-store book-club
    comic-books short-stories love-stories children-stories poetry-magazine theatre-tickets concert-hall opera-house
    orchestra-live photo-archive photo-club travel-guide travel-blog cheap-flights cheap-hotels hotel-guide
    city-guide las-vegas-guide royal-palace royal-society train-times fast-trains bus-times airport-parking
    airline-tickets map-service hiking-trails cycling-club running-track race-track track-and-field track-parcel
    parcel-tracking package-tracker time-tracking bug-tracker issue-tracker fitness-tracker eye-tracking
    sports-club sports-news sports-centre football-results football-jerseys team-jerseys tennis-club chess-club
    chess-online board-games video-games games-online games-review online-games win-loss-tables world-cup-win
    recipe-book quick-recipes easy-recipes cooking-school hot-soup hot-springs slow-food fast-food diet-and-nutrition
    keto-recipes healthy-diet healthy-weight weight-training restaurant-guide wine-guide coffee-house tea-shop
    garden-blog garden-centre flower-shop farm-museum farm-shop organic-farm wind-farm dairy-farm animal-shelter
    dog-training cat-rescue bird-watch watch-repair watches-history clock-museum bird-cams girls-school
    girls-football boys-and-girls-club young-girls-coding women-health teens-library singles-tennis
    health-service health-advice hospital-trust dental-clinic community-pharmacy pharmacy-school prescription-service
    pharmacy-opening-hours drug-information sleep-clinic sleeping-bags massage-therapy physiotherapy-clinic
    cure-for-malaria steroids-in-medicine virus-research virus-genome mental-health nurse-training first-aid
    law-review law-school legal-advice court-service police-service fire-service tax-office tax-advice government-office
    town-council city-council parliament-live national-lottery-fund election-results passport-office
    embassy-service vote-info community-forum community-centre help-desk help-line youth-club charity-shop
    gift-shop gift-cards-paper card-games greeting-cards identity-cards-office toys-museum wooden-toys
    tech-blog tech-news developer-docs developer-network python-docs python-scripts java-forum wiki-project
    free-software open-source software-download download-centre software-foundation computer-science computer-museum
    web-server mail-server server-hosting server-docs cloud-hosting network-tools network-engineer social-network
    mobile-phones mobile-network phone-book email-service email-login library-login student-login login-help
    account-help my-account user-guide user-forum user-manual password-manager secure-login security-advice
    security-research control-systems remote-control spam-filter virus-scanner click-and-collect exchange-student
    stock-exchange exchange-rates link-collection links-and-resources web-links banner-printing pop-music pop-art
    native-plants native-languages robot-lab robot-club signals-and-systems traffic-signals power-generator
    themes-and-templates theme-park content-management page-layout web-pages home-page host-family web-host
    kit-cars drum-kit first-aid-kit rock-crack-climbing serial-drama serial-port keys-and-locks piano-keys
    savings-bank city-bank bank-holidays credit-union home-loans mortgage-advice money-advice money-museum cash-register
    cash-and-carry income-tax income-statistics profit-and-loss investment-bank insurance-advice pension-fund
    options-trading-course wallet-leather prize-winners nobel-prize book-prize winner-stories reward-scheme
    bonus-track city-marathon furniture-outlet factory-outlet power-outlet discount-store discount-books special-offers
    job-offers shoe-shop shoes-repair handbags-design bags-and-cases clothes-shop second-hand-shop supermarket-online
    shop-online buy-and-sell buy-local buy-tickets buy-books-online best-books best-recipes best-practice
    building-materials house-design home-improvement work-from-home-advice car-review used-cars car-parts
    bicycle-repair stream-ecology river-streams music-stream free-concerts free-museums free-maps free-fonts
    dating-of-rocks carbon-dating secret-garden secret-history club-house lucky-charms-folklore big-band
    big-history rich-soils star-charts movie-stars stars-and-planets hub-city transport-hub tube-map tube-stations
    chat-room web-chat chat-with-experts city-escort-cars comment-pages viral-infections viral-genetics
    tips-and-tricks garden-tips travel-tips city-sites heritage-sites now-playing what-is-on-now tonight-on-television
    article-archive news-articles affiliate-societies article-index verify-facts fact-check check-in check-lists
    claim-forms insurance-claim alert-service flood-alert call-for-papers double-bass double-stars
    mega-fauna strip-cartoons comic-strip instant-coffee instant-soup sure-start advance-booking bad-weather
    writing-course writing-tips documents-archive historic-documents diploma-courses games-apk-docs celebs-interviews
    chips-and-fish computer-chips phone-stats statistics-office stats-course odds-and-ends likes-and-dislikes
    bulk-foods bulk-carriers slim-volumes vip-lounge tea-service hd-television hd-video male-choir male-nurses
    no-waste generic-programming generic-drugs-agency amateur-radio amateur-astronomy lesbian-history gay-rights
    gay-history pride-march exploit-research malware-research-lab scripts-and-letters clips-and-pins news-clips
    clicks-and-bricks lose-nothing-luggage get-involved get-started make-and-mend your-council your-health
    petty-cash cash-machines cash-flow-course profit-sharing non-profit not-for-profit verify-a-certificate
    click-chemistry double-click-help science-videos school-videos how-to-videos cheap-eats cheap-recipes bonus-chapter
    blast-furnace blast-walls mailer-docs download-manuals download-forms yarn-spinner spinner-dolphins fake-fur
    miracle-plays miracle-fruit-plants bot-workshop chat-bot-docs followers-of-fashion replica-ships slots-for-visits
    ads-for-local-jobs classified-ads small-ads ad-museum best-bet-recipes cams-and-gears wildlife-cams
    pills-and-tablets pocket-money money-saving loader-trucks verify-docs
    accounts-office company-accounts binary-search binary-stars bidding-for-contracts cdn-docs pizza-delivery
    parcel-delivery id-office iphone-help iphone-repair forgotten-passwords paypal-docs holiday-pics family-pics
    book-reviews film-reviews redirect-docs suspended-ceilings file-sync calendar-sync visitor-centre visitor-guide
    harbour-webcam mountain-webcam weather-webcams bitcoin-news crack-repair stolen-bikes-register front-loader
    popup-shops popup-books doorway-design forex-course
    generator-repair alternative-medicine forex-reserves-data crypto-museum cryptography-course bitcoin-research
    install-guide install-docs rent-a-bike house-rent pay-your-bill pay-scales loss-adjusters viral-load telemetry-docs
""".split()
